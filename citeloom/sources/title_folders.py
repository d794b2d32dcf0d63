"""Read and write title corpora stored as one folder per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from citeloom.sources.csv_files import READ_OPTIONS, WRITE_OPTIONS
from citeloom.storage import (
    DEFAULT_PARTITION_NAME,
    get_partition_path,
    read_or_empty,
    safe_overwrite_writer,
)

_TITLE_SCHEMA = "doc_id long, title string"


def write_title_folders(
    corpus_df: DataFrame, folder: str, titles_per_file: int = 2_000
) -> None:
    """Overwrite ``folder`` with headerless ``doc_id,title`` CSV files partitioned by ``category``.

    The rebalance hint splits a skewed category across multiple tasks.
    """
    titles_df = corpus_df.select("doc_id", "title", "category").hint(
        "rebalance", "category"
    )
    writer = safe_overwrite_writer(titles_df, folder).options(
        **WRITE_OPTIONS, maxRecordsPerFile=titles_per_file
    )
    writer.partitionBy("category").csv(folder)


def read_title_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read all category partitions as ``(doc_id, category, title)``."""
    df = read_or_empty(
        spark, folder, f"{_TITLE_SCHEMA}, category string", "csv", READ_OPTIONS
    )
    # Categories are never null or empty, so treat the default partition name as a literal value.
    category = coalesce("category", lit(DEFAULT_PARTITION_NAME)).alias("category")
    return df.select("doc_id", category, "title")


def read_category(spark: SparkSession, folder: str, category: str) -> DataFrame:
    """Read a single category partition without listing or scanning the others."""
    partition_path = get_partition_path(folder, "category", category)
    df = read_or_empty(spark, partition_path, _TITLE_SCHEMA, "csv", READ_OPTIONS)
    return df.select("doc_id", lit(category).alias("category"), "title")


def read_text_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all files under a folder as ``(file_path, content)``.

    The result is the input for ``corpus.explode_lines_with_category``.
    """
    files_df = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files_df.select(col("path").alias("file_path"), "content")
