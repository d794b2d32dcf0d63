"""Column expressions that flatten nested citation record fields for the article table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    get,
    lit,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

# Placeholders in the flat table for an unknown number or code, and for an unknown issue date.
UNKNOWN = "0"
UNKNOWN_ISSUE_DATE = "1970-Jan-01"


def or_empty(text: Column) -> Column:
    return coalesce(text, lit(""))


def coalesce_unknown(text: Column) -> Column:
    return coalesce(text, lit(UNKNOWN))


def _concat_ws_strict(separator: str, first: Column, *others: Column) -> Column:
    """Join strings with a separator. Unlike ``concat_ws``, return null if any input is null."""
    return concat(
        first, *(part for other in others for part in (lit(separator), other))
    )


def join_with_commas(items: Column) -> Column:
    """Join an array with commas for the flat table, trimming leading and trailing commas."""
    return btrim(array_join(items, ","), lit(","))


def date_text(date: Column) -> Column:
    """Format raw date parts as ``year-month-day``, or return an empty string if any is missing."""
    return or_empty(_concat_ws_strict("-", date["year"], date["month"], date["day"]))


def last_date_text(dates: Column) -> Column:
    """Format the last date in document order, which is not necessarily the most recent."""
    return date_text(try_element_at(dates, lit(-1)))


def plain_title(title: Column) -> Column:
    return replace(or_empty(title), lit('"'))


def format_author_names(authors: Column) -> Column:
    """Format each author as ``forename surname initials``, skipping those with a missing part."""
    names = transform(
        authors, lambda a: _concat_ws_strict(" ", a["fore"], a["last"], a["initials"])
    )
    return array_compact(names)


def issue_fields(issue: Column) -> tuple[Column, Column, Column]:
    """Return the volume, number and date of a journal issue.

    The fields are validated together: a missing volume or number, or an unparseable date,
    replaces all three with placeholders. A free-text range like ``1991 Nov-Dec`` resolves to the
    first day of its end month.
    """
    date = issue["date"]
    tokens = split(date["free_text"], " ")
    end_month = get(split(get(tokens, 1), "-"), 1)
    parsed_date = coalesce(
        _concat_ws_strict("-", date["year"], date["month"]),
        _concat_ws_strict("-", get(tokens, 0), end_month, lit("01")),
    )
    is_invalid = issue.isNotNull() & (
        issue["volume"].isNull()
        | issue["number"].isNull()
        | (date.isNotNull() & parsed_date.isNull())
    )
    return (
        when(is_invalid, UNKNOWN).otherwise(issue["volume"]),
        when(is_invalid, UNKNOWN).otherwise(issue["number"]),
        when(is_invalid, UNKNOWN_ISSUE_DATE).otherwise(parsed_date),
    )
