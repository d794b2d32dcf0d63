"""Batch and streaming queries over the citation graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citeloom.functions.dates import span_end_ms
from citeloom.operators import cocitation, communities, graph, publications
from citeloom.sources import csv_files, line_files
from citeloom.sources.tables import read_table, stream_table
from citeloom.storage import new_scratch_path
from citeloom.streaming.ranks import (
    BATCH_SECONDS,
    BatchRanks,
    CumulativeRanks,
    EdgeLog,
    HeavilyCited,
)


def _read_raw_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    column_mapping = {"source_id": "source", "target_id": "target"}
    return read_table(spark, data_dir, "edges").withColumnsRenamed(column_mapping)


def _read_valid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.filter_valid_edges(_read_raw_edges(spark, data_dir))


def _export_edges(
    edges: DataFrame, input_df: DataFrame, output_dir: str | None
) -> DataFrame:
    spark = edges.sparkSession
    edges_dir = f"{output_dir or new_scratch_path(spark, 'export')}/edges"
    csv_files.write_edges(
        csv_files.gather_by_source(edges), edges_dir, covering=input_df
    )
    return csv_files.read_edges(spark, edges_dir)


def citation_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the edges in the articles' reference lists to CSV and read them back."""
    articles = read_table(spark, data_dir, "articles")
    return _export_edges(
        graph.extract_citation_edges(articles), articles, output_dir
    ).fillna("", "source")


def clean_edge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the edge files with numeric targets only and read them back."""
    raw_edges = _read_raw_edges(spark, data_dir)
    return _export_edges(graph.filter_numeric_targets(raw_edges), raw_edges, output_dir)


def distinct_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate citations, counting the rows and files in which each one appears."""
    return graph.deduplicate_edges(_read_valid_edges(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted list of papers that each paper cites."""
    return graph.build_adjacency_lists(_read_valid_edges(spark, data_dir))


def citation_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's out-degree (papers it cites) and in-degree (papers that cite it)."""
    return graph.compute_degrees(_read_valid_edges(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the citation graph."""
    return graph.find_connected_components(_read_valid_edges(spark, data_dir))


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities: groups of papers that cite each other more than expected by chance."""
    return communities.communities(_read_valid_edges(spark, data_dir))


def co_cited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten papers most often co-cited with each paper."""
    return cocitation.top_k_co_cited(_read_valid_edges(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank of every cited paper after one undamped PageRank iteration."""
    return graph.compute_pagerank_step(_read_valid_edges(spark, data_dir)).select(
        "node", "rank"
    )


def rank_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked papers in the whole graph."""
    return graph.get_top_ranked_nodes(pagerank_step(spark, data_dir)).select(
        "place", "node", "rank"
    )


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each citing paper's contribution to the rank of each paper it cites."""
    return graph.compute_rank_contributions(_read_valid_edges(spark, data_dir))


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank of every paper after ten damped PageRank iterations."""
    return graph.compute_damped_pagerank(_read_valid_edges(spark, data_dir))


def rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank thresholds for the top 50%, 10%, 1% and 0.1% of papers."""
    return graph.compute_rank_quantiles(pagerank_step(spark, data_dir))


def graph_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of citing papers, cited papers and edges, per file and in total."""
    return graph.estimate_graph_size(_read_valid_edges(spark, data_dir))


def top_ranked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten papers by citation weight for each publication type."""
    return publications.get_top_ranked_by_type(read_table(spark, data_dir, "articles"))


def journal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the citation count and citation weight received by each journal's papers."""
    return publications.compute_journal_ranks(read_table(spark, data_dir, "articles"))


def journal_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the citation graph into journal-to-journal edges."""
    return publications.compute_journal_flows(read_table(spark, data_dir, "articles"))


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's papers, citations, citation weight and h-index from citation files."""
    return publications.compute_author_impact(
        read_table(spark, data_dir, "citation_files", spread=True)
    )


def edge_file_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the stream of edge lines and store it as an edge table."""
    job = EdgeLog(spark, output_dir or new_scratch_path(spark, "edge-log"))
    job.catch_up(stream_table(spark, data_dir, "edge_lines"))
    return job.edges.read()


def _run_batch_ranks_job(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> BatchRanks:
    job = BatchRanks(spark, output_dir or new_scratch_path(spark, "batch-ranks"))
    job.catch_up(stream_table(spark, data_dir, "edge_lines"))
    return job


def stream_pagerank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each 20-second batch of the stream of edge lines and return the saved ranks."""
    return _run_batch_ranks_job(spark, data_dir, output_dir).ranks()


def stream_rank_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten highest-ranked papers in each 20-second batch of the stream of edge lines."""
    return _run_batch_ranks_job(spark, data_dir, output_dir).preview()


def rank_text_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ranks of all batches as text, read them back and summarize them per paper."""
    ranks_dir = f"{output_dir or new_scratch_path(spark, 'rank-history')}/ranks"
    edges = graph.extract_edges_from_lines(read_table(spark, data_dir, "edge_lines"))
    batched_edges = edges.withColumn(
        "batch_ms", span_end_ms(col("arrived_at"), BATCH_SECONDS)
    )
    line_files.write_rank_batches(
        graph.compute_pagerank_step(batched_edges, by=["batch_ms"]), ranks_dir
    )
    return graph.summarize_rank_history(line_files.read_rank_batches(spark, ranks_dir))


def stream_cumulative_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a cumulative rank table over the whole stream of edge lines."""
    job = CumulativeRanks(
        spark, output_dir or new_scratch_path(spark, "cumulative-ranks")
    )
    job.catch_up(stream_table(spark, data_dir, "edge_lines"))
    return job.ranks()


def stream_heavy_cited(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find heavy hitters, papers cited by at least 0.1% of streamed edges, using bounded state."""
    job = HeavilyCited(spark, output_dir or new_scratch_path(spark, "heavily-cited"))
    job.catch_up(stream_table(spark, data_dir, "edge_lines"))
    return job.report()
