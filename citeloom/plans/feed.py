"""Queries for the feed pipeline, from file discovery to article ingestion and ranking."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import links
from citeloom.operators.joins import filter_by_keys
from citeloom.sources.link_topic import FolderTopic, read_ledger
from citeloom.sources.tables import read_table, stream_table
from citeloom.storage import new_scratch_path
from citeloom.streaming.feed import (
    CitationIngest,
    FeedChain,
    LinkDiscovery,
    LinkSubscription,
)
from citeloom.streaming.job import FileSource
from citeloom.streaming.overdue import OverdueFilesJob


def _read_link_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, f"{data_dir}/link_ledger.parquet")


def _make_file_source(spark: SparkSession, data_dir: str) -> FileSource:
    def read_files_by_name(file_names: DataFrame) -> DataFrame:
        files = read_table(spark, data_dir, "citation_files", spread=True)
        return filter_by_keys(files, file_names, "file_name")

    return read_files_by_name


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the link targets from every fetched directory page, grouped by listing."""
    return links.link_sightings(
        read_table(spark, data_dir, "listing_polls", spread=True)
    )


def unprocessed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed data files that are not yet in the ledger."""
    listed_df = links.listed_files(
        read_table(spark, data_dir, "listing_polls", spread=True)
    )
    unprocessed_df = links.not_in_ledger(listed_df, _read_link_ledger(spark, data_dir))
    return unprocessed_df.select("base_url", "file_name", "url")


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each data file across the listings, ledger, topic and landed files."""
    return links.reconcile(
        read_table(spark, data_dir, "listing_polls", spread=True),
        _read_link_ledger(spark, data_dir),
        read_table(spark, data_dir, "link_messages"),
        read_table(spark, data_dir, "citation_files"),
    )


def stream_link_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each new data file in the polled listings once and return the new ledger entries."""
    job_dir = output_dir or new_scratch_path(spark, "discovery")
    job = LinkDiscovery(
        spark,
        job_dir,
        FolderTopic(f"{job_dir}/topic"),
        _read_link_ledger(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "listing_polls", spread=True))
    return job.announced()


def subscribe_links(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the stream of link messages into URLs and output names."""
    job = LinkSubscription(spark, output_dir or new_scratch_path(spark, "subscription"))
    job.catch_up(stream_table(spark, data_dir, "link_messages"))
    return job.links.read()


def stream_overdue_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the link message and landed file streams and return each file's delay and status."""
    job = OverdueFilesJob(spark, output_dir or new_scratch_path(spark, "overdue-files"))
    messages = stream_table(spark, data_dir, "link_messages")
    job.catch_up(messages, stream_table(spark, data_dir, "citation_files"))
    return job.final_report()


def stream_citation_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest every announced file and return the stored articles with their stored edge counts."""
    job_dir = output_dir or new_scratch_path(spark, "ingest")
    job = CitationIngest(spark, job_dir, _make_file_source(spark, data_dir))
    job.catch_up(stream_table(spark, data_dir, "link_messages"))
    return job.articles_with_edge_counts()


def listings_to_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run discovery, ingestion and ranking end to end and return the ranks of every batch."""
    job_dir = output_dir or new_scratch_path(spark, "feed")
    pipeline = FeedChain(
        spark,
        job_dir,
        _make_file_source(spark, data_dir),
        _read_link_ledger(spark, data_dir),
    )
    pipeline.catch_up(stream_table(spark, data_dir, "listing_polls", spread=True))
    return pipeline.ranking.ranks()
