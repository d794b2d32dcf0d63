"""Queries over citation files and the flat article table."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.jobs.backfill import backfill
from citeloom.operators import articles, publications
from citeloom.sources import csv_files
from citeloom.sources.tables import (
    ARTICLE_COLUMNS,
    ARTICLE_SCHEMA,
    read_table,
    stream_table,
)
from citeloom.storage import save_table, new_scratch_path
from citeloom.streaming.current import CurrentArticles, CurrentEdges


def _read_citation_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citation_files", spread=True)


def xml_gz_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an inventory of the citation files with their read status and content counts."""
    return articles.build_file_inventory(_read_citation_files_table(spark, data_dir))


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records missing a required element and return the quarantine table."""
    rejected_df = articles.get_rejected_records(
        articles.parse_and_validate(
            _read_citation_files_table(spark, data_dir), columns=()
        )
    )
    return save_table(
        rejected_df, f"{output_dir or new_scratch_path(spark, 'validation')}/quarantine"
    )


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's completion date, revision date and last history date."""
    columns = ("date_completed", "date_revised", "pubmed_pub_date")
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), *columns
    )


def journal_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract journal metadata and publication status, with placeholders for missing values."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir),
        "journal_issn",
        "journal_title",
        "journal_iso_abbr",
        "country",
        "medline_ta",
        "nlm_unique_id",
        "issn_linking",
        "publication_status",
    )


def journal_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's journal volume, issue and issue date."""
    columns = ("journal_volume", "journal_issue", "journal_pub_date")
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), *columns
    )


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's full title as plain text."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), "article_title"
    )


def first_of_repeated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's first language, publication type and article ID."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir),
        "language",
        "pub_types",
        "article_id",
    )


def record_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's authors as a delimited string and as an array."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), "authors", "author_list"
    )


def record_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each record's MeSH headings as a delimited string and as an array."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), "mesh_headings", "heading_list"
    )


def record_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first ID of each reference in a record, as a delimited string and as an array."""
    return articles.extract_record_columns(
        _read_citation_files_table(spark, data_dir), "reference_ids", "reference_list"
    )


def heading_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MeSH heading pairs that co-occur on papers, with their lift over chance."""
    return publications.compute_heading_cooccurrence(
        _read_citation_files_table(spark, data_dir)
    )


def article_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the flat article table from all citation files and return the saved table."""
    return backfill(
        _read_citation_files_table(spark, data_dir),
        output_dir or new_scratch_path(spark, "backfill"),
    )


def current_articles_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the citation file stream into a table with one current row per publication."""
    job = CurrentArticles(
        spark, output_dir or new_scratch_path(spark, "current-articles")
    )
    job.catch_up(stream_table(spark, data_dir, "citation_files", spread=True))
    return job.articles()


def current_edges_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the citation file stream into a table of the current records' citation edges."""
    job = CurrentEdges(spark, output_dir or new_scratch_path(spark, "current-edges"))
    job.catch_up(stream_table(spark, data_dir, "citation_files", spread=True))
    return job.edges()


def typed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the article table's date strings and replace placeholder values with nulls."""
    return articles.with_typed_columns(read_table(spark, data_dir, "articles"))


def article_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the article table as CSV, grouped by source file, and read it back."""
    export_path = f"{output_dir or new_scratch_path(spark, 'export')}/articles"
    articles_df = read_table(spark, data_dir, "articles").select(
        "source_file", *ARTICLE_COLUMNS
    )
    csv_files.write_by_source(csv_files.gather_by_source(articles_df), export_path)
    return csv_files.read_by_source(spark, export_path, ARTICLE_SCHEMA)
