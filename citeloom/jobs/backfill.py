"""Load a set of gzipped citation files into the flat article table in one batch run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.functions.links import source_file_of
from citeloom.operators import articles
from citeloom.sources.source_outputs import replace_sources
from citeloom.sources.tables import ARTICLE_COLUMNS, ARTICLE_SCHEMA
from citeloom.storage import cached, read_or_empty


def backfill(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``articles`` and ``quarantine`` under ``output_dir``, and return the article table.

    Each file is parsed once, without a shuffle. Both outputs are partitioned by source file.
    Reloading a file overwrites its rows in both, so a repaired file is cleared from quarantine.
    """
    source_file = source_file_of(col("file_name")).alias("source_file")
    with cached(articles.parse_and_validate(files_df)) as validated_df:
        outputs = {
            "articles": articles.get_accepted_records(validated_df),
            "quarantine": articles.get_quarantine_records(validated_df).select(
                "*", source_file
            ),
        }
        loaded_sources_df = validated_df.select(source_file)
        for name, output_df in outputs.items():
            replace_sources(output_df, f"{output_dir}/{name}", loaded_sources_df)
    return read_articles(files_df.sparkSession, output_dir)


def read_articles(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"{ARTICLE_SCHEMA}, source_file string"
    articles_df = read_or_empty(spark, f"{output_dir}/articles", schema).fillna(
        "", "source_file"
    )
    return articles_df.select("source_file", *ARTICLE_COLUMNS)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"{articles.QUARANTINE_SCHEMA}, source_file string"
    return read_or_empty(spark, f"{output_dir}/quarantine", schema).drop("source_file")
