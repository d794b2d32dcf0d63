"""Column expressions for publication ids, edge list lines and serialised ranks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    replace,
    split,
    substring,
    substring_index,
    transform,
    when,
)

from citeloom.functions.text import is_non_empty, trim_white_space

EDGE_HEADER = ("Source", "Target")

# Escape sequences for quotes and line breaks inside the quoted id of a rank line.
_ESCAPES = (("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"))


def is_publication_id(text: Column) -> Column:
    """Check that text has only ASCII digits. Ids stay strings because they may exceed 64 bits."""
    return text.rlike(r"\A[0-9]++\z")


def parse_cited_ids(reference_ids: Column) -> Column:
    """Parse a comma-separated list of publication ids in order, dropping DOIs and invalid ids."""
    entries = transform(split(reference_ids, ","), trim_white_space)
    return F.filter(entries, is_publication_id)


def _first_two_fields(line: Column) -> Column:
    return substring_index(line, ",", 2)


def edge_source(line: Column) -> Column:
    return substring_index(line, ",", 1)


def edge_target(line: Column) -> Column:
    """Return the raw second field of a line whose ``edge_error_reason`` is null."""
    return substring_index(_first_two_fields(line), ",", -1)


def edge_error_reason(line: Column) -> Column:
    """Return the reason a line is not a valid edge, or null if it is valid."""
    pair = _first_two_fields(line)
    return (
        when(~is_non_empty(line), "blank_line")
        .when(line.startswith(","), "no_source")
        .when(~line.contains(",") | pair.endswith(","), "no_target")
        .when(pair == ",".join(EDGE_HEADER), "header")
    )


def format_rank_line(node: Column, rank: Column) -> Column:
    """Format a node and its rank as a Python tuple literal, such as ``('10', 1.5)``."""
    escaped = replace(node, lit("\\"), lit("\\\\"))
    for char, escape in _ESCAPES:
        escaped = replace(escaped, lit(char), lit(escape))
    return concat(lit("('"), escaped, lit("', "), rank.cast("string"), lit(")"))


def parse_rank_line_node(line: Column) -> Column:
    """Parse the node id from a line produced by ``format_rank_line``.

    Splitting on escaped backslashes first prevents misreading them as the start of another escape.
    """

    def unescape(part: Column) -> Column:
        for char, escape in _ESCAPES:
            part = replace(part, lit(escape), lit(char))
        return part

    non_id_length = len("('', ") + length(_last_field(line))
    escaped = substring(line, 3, length(line) - non_id_length)
    unescaped = array_join(transform(split(escaped, r"\\\\"), unescape), "\\")
    return when(line.contains("\\"), unescaped).otherwise(escaped)


def parse_rank_line_value(line: Column) -> Column:
    return replace(_last_field(line), lit(")")).cast("double")


def _last_field(line: Column) -> Column:
    return substring_index(line, " ", -1)
