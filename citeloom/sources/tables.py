"""Schemas and readers for input tables stored at ``<data_dir>/<name>.parquet`` (file or folder)."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.storage import stored_bytes

ARTICLE_COLUMNS = (
    "pmid",
    "date_completed",
    "date_revised",
    "journal_issn",
    "journal_volume",
    "journal_issue",
    "journal_pub_date",
    "journal_title",
    "journal_iso_abbr",
    "article_title",
    "authors",
    "language",
    "pub_types",
    "country",
    "medline_ta",
    "nlm_unique_id",
    "issn_linking",
    "mesh_headings",
    "pubmed_pub_date",
    "publication_status",
    "article_id",
    "reference_ids",
)
ARTICLE_SCHEMA = ", ".join(f"{name} string" for name in ARTICLE_COLUMNS)

SCHEMAS = {
    "listing_polls": "base_url string, polled_at timestamp, html string",
    "link_ledger": "file_name string",
    "link_messages": (
        "msg_offset long, msg_partition int, sent_at timestamp, msg_key binary, msg_value binary"
    ),
    "citation_files": "file_name string, landed_at timestamp, content binary",
    "articles": f"doc_id long, source_file string, {ARTICLE_SCHEMA}",
    "edges": "source_id string, target_id string, source_file string",
    "edge_lines": "file_name string, arrived_at timestamp, line_no int, line_text string",
    "title_files": "file_path string, content binary",
    "point_lines": "point_id long, file_name string, arrived_at timestamp, line_text string",
    "topic_mixes": "mix_id long, weights array<double>",
    "stop_words": "word string, list_name string",
    "lexicon": "token string, lemma string, pos string",
    "article_stream": "doc_id long, source_file string, arrived_at timestamp, article_title string",
    "tagged_titles": (
        "title_id long, split string, words array<struct<token string, pos string, lemma string>>"
    ),
}

# Below this size per core, a table scan has too few partitions to use every core.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 8 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table.

    Set ``spread`` to repartition a small table across all cores before expensive parsing.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_if_small(df, path) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table as a stream that picks up each new Parquet file."""
    # The file source treats a plain path as a directory; a glob can also match a single file.
    df = spark.readStream.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
    return repartition_if_small(df, f"{data_dir}/{name}.parquet") if spread else df


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` to the default parallelism if its source data at ``path`` is small."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if stored_bytes(spark, path) >= num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores)
