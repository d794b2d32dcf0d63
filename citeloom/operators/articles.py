"""Parse, validate and flatten citation file entries into the article table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from citeloom.functions import records
from citeloom.functions.dates import parse_issue_date, parse_numeric_date
from citeloom.functions.links import source_file_of
from citeloom.operators.ordering import top_k_per_group
from citeloom.sources.citation_xml import DELETION, STATUS_OK, RECORD, read_entries
from citeloom.sources.tables import ARTICLE_COLUMNS

_ColumnRule = tuple[str, Callable[[Column], Column]]


def _identity(value: Column) -> Column:
    return value


def _extract_authors(byline: Column) -> Column:
    return records.format_author_names(byline["authors"])


def _extract_headings(headings: Column) -> Column:
    return array_compact(headings["descriptor"])


def _extract_reference_ids(references: Column) -> Column:
    return array_compact(references["first_id"])


# Maps each column of the flat table to its source field and transformation.
_FLAT_RULES: dict[str, _ColumnRule] = {
    "pmid": ("pmid", _identity),
    "date_completed": ("completed", records.date_text),
    "date_revised": ("revised", records.date_text),
    "journal_issn": (
        "journal",
        lambda journal: records.coalesce_unknown(journal["issn"]),
    ),
    "journal_volume": ("issue", lambda issue: records.issue_fields(issue)[0]),
    "journal_issue": ("issue", lambda issue: records.issue_fields(issue)[1]),
    "journal_pub_date": ("issue", lambda issue: records.issue_fields(issue)[2]),
    "journal_title": ("journal", lambda journal: journal["title"]),
    "journal_iso_abbr": (
        "journal",
        lambda journal: records.or_empty(journal["iso_abbr"]),
    ),
    "article_title": ("title", records.plain_title),
    "authors": (
        "byline",
        lambda byline: records.join_with_commas(_extract_authors(byline)),
    ),
    "language": ("language", _identity),
    "pub_types": ("pub_type", records.or_empty),
    "country": ("journal_info", lambda info: records.or_empty(info["country"])),
    "medline_ta": ("journal_info", lambda info: records.or_empty(info["medline_ta"])),
    "nlm_unique_id": (
        "journal_info",
        lambda info: records.coalesce_unknown(info["nlm_unique_id"]),
    ),
    "issn_linking": (
        "journal_info",
        lambda info: records.coalesce_unknown(info["issn_linking"]),
    ),
    "mesh_headings": (
        "headings",
        lambda headings: records.join_with_commas(_extract_headings(headings)),
    ),
    "pubmed_pub_date": ("history", records.last_date_text),
    "publication_status": ("publication_status", _identity),
    "article_id": ("article_id", _identity),
    "reference_ids": (
        "references",
        lambda references: records.join_with_commas(_extract_reference_ids(references)),
    ),
}

# Array versions of the comma-joined columns, which cannot be split as names may contain commas.
_LIST_RULES: dict[str, _ColumnRule] = {
    "author_list": ("byline", _extract_authors),
    "heading_list": ("headings", _extract_headings),
    "reference_list": ("references", _extract_reference_ids),
}
_COLUMN_RULES = _FLAT_RULES | _LIST_RULES
_VALIDATED_FIELDS = (
    "pmid",
    "journal",
    "language",
    "journal_info",
    "publication_status",
)

QUARANTINE_SCHEMA = "file_name string, position long, pmid string, reason string"


def _missing_elements() -> Column:
    info = col("journal_info")
    null_checks = {
        "pmid": col("pmid").isNull(),
        "journal_title": col("journal.title").isNull(),
        "language": col("language").isNull(),
        "medline_ta": info.isNotNull() & info["medline_ta"].isNull(),
        "nlm_unique_id": info.isNotNull() & info["nlm_unique_id"].isNull(),
        "publication_status": col("publication_status").isNull(),
    }
    return array_compact(
        array(*(when(is_missing, name) for name, is_missing in null_checks.items()))
    )


def parse_and_validate(
    files: DataFrame, columns: Sequence[str] = ARTICLE_COLUMNS
) -> DataFrame:
    """Parse, validate and flatten citation files in one pass without a shuffle.

    Returns one row per entry with the requested ``columns``. For records, ``missing`` lists the
    required elements that are absent. Only the XML fields needed for these are read. Cache the
    result when passing it to more than one of ``get_accepted_records``, ``get_rejected_records``,
    ``get_quarantine_records`` and ``get_change_records``.
    """
    columns = [name for name in columns if name != "pmid"]
    entries = read_entries(
        files, [*_VALIDATED_FIELDS, *(_COLUMN_RULES[name][0] for name in columns)]
    )
    return entries.select(
        "file_name",
        "kind",
        "status",
        "position",
        when(col("kind") == RECORD, _missing_elements()).alias("missing"),
        "pmid",
        *(
            _COLUMN_RULES[name][1](col(_COLUMN_RULES[name][0])).alias(name)
            for name in columns
        ),
    )


def _is_accepted() -> Column:
    return array_size("missing") == 0


def _is_rejected() -> Column:
    return array_size("missing") > 0


def extract_record_columns(files: DataFrame, *columns: str) -> DataFrame:
    """Return ``file_name``, ``pmid`` and ``columns`` for every accepted record in ``files``."""
    return (
        parse_and_validate(files, columns)
        .filter(_is_accepted())
        .select("file_name", "pmid", *columns)
    )


def get_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the flat article table: ``source_file`` and 22 string columns per valid record."""
    source_file = source_file_of(col("file_name")).alias("source_file")
    return validated_df.filter(_is_accepted()).select(source_file, *ARTICLE_COLUMNS)


def get_rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that lack required elements, with the element names in ``missing``."""
    return validated_df.filter(_is_rejected()).select("file_name", "pmid", "missing")


def get_quarantine_records(validated_df: DataFrame) -> DataFrame:
    """Return the unreadable files and rejected records to quarantine, each with a reason."""
    reason = coalesce("status", concat(lit("lacks "), array_join("missing", ", ")))
    return validated_df.filter((col("status") != STATUS_OK) | _is_rejected()).select(
        "file_name", "position", "pmid", reason.alias("reason")
    )


def get_change_records(validated_df: DataFrame) -> DataFrame:
    """Return accepted records and deletions (``is_deleted``), sequenced by ``file_name, position``."""
    is_deletion = (col("kind") == DELETION) & col("pmid").isNotNull()
    return (
        validated_df.filter(_is_accepted() | is_deletion)
        .withColumn("is_deleted", is_deletion)
        .drop("kind", "status", "missing")
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each pmid. Each task deduplicates before the shuffle."""
    order = [desc("file_name"), desc("position")]
    return top_k_per_group(changes_df, ["pmid"], order, 1).drop("place")


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's status and its counts of records, distinct pmids and deletions."""
    is_record = col("kind") == RECORD
    return (
        read_entries(files, ["pmid"])
        .groupBy("file_name")
        .agg(
            F.max("status").alias("status"),
            count_if(is_record).alias("n_records"),
            count_distinct(when(is_record, col("pmid"))).alias("n_pmids"),
            count_if(col("kind") == DELETION).alias("n_deletions"),
        )
    )


def with_typed_columns(articles: DataFrame) -> DataFrame:
    """Parse the flat table's date strings and replace placeholder values with nulls."""
    is_undated = (col("journal_pub_date") == records.UNKNOWN_ISSUE_DATE) & (
        col("journal_volume").eqNullSafe(records.UNKNOWN)
    )
    placeholder_columns = (
        "journal_issn",
        "journal_volume",
        "journal_issue",
        "nlm_unique_id",
    )
    return articles.select(
        "doc_id",
        "pmid",
        parse_numeric_date(col("date_completed")).alias("completed_on"),
        parse_numeric_date(col("date_revised")).alias("revised_on"),
        parse_numeric_date(col("pubmed_pub_date")).alias("history_on"),
        when(~is_undated, parse_issue_date(col("journal_pub_date"))).alias("issued_on"),
        *(
            when(~col(c).isin(records.UNKNOWN, ""), col(c)).alias(c)
            for c in placeholder_columns
        ),
    )
