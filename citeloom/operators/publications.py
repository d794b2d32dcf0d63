"""Citation metrics by publication, type, journal and author, plus heading co-occurrence."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from citeloom.functions.edges import parse_cited_ids
from citeloom.functions.text import is_non_empty
from citeloom.operators import graph
from citeloom.operators.articles import (
    get_change_records,
    get_latest_changes,
    parse_and_validate,
)
from citeloom.operators.cocitation import count_pairs
from citeloom.operators.joins import HotKeys, Lookup
from citeloom.storage import stage

UNKNOWN_JOURNAL = "0"


def get_latest_versions(articles_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each pmid's latest row, ordered by ``source_file``, then ``doc_id``."""
    latest = F.max(struct("source_file", "doc_id", *columns)).alias("newest")
    return (
        articles_df.groupBy("pmid")
        .agg(latest)
        .select("pmid", *(f"newest.{c}" for c in columns))
    )


def _get_publication_journals(articles_df: DataFrame) -> DataFrame:
    journal_id = col("nlm_unique_id")
    journal = when(is_non_empty(journal_id), journal_id).otherwise(UNKNOWN_JOURNAL)
    return get_latest_versions(articles_df, "nlm_unique_id").select(
        col("pmid").alias("node"), journal.alias("journal")
    )


def get_top_ranked_by_type(articles_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` publications of each type by citation weight received."""
    publications_df = (
        get_latest_versions(articles_df, "pub_types", "article_title")
        .filter(is_non_empty(col("pub_types")))
        .withColumnRenamed("pmid", "node")
    )
    ranked_df = publications_df.join(
        graph.compute_pagerank_step(graph.extract_citation_edges(articles_df)), "node"
    )
    return graph.get_top_ranked_nodes(ranked_df, ["pub_types"], k).select(
        "pub_types",
        "place",
        col("node").alias("pmid"),
        "article_title",
        "n_citers",
        "rank",
    )


def compute_journal_ranks(articles_df: DataFrame) -> DataFrame:
    """Aggregate publication counts, citations received and citation weight per journal."""
    ranks_df = graph.compute_pagerank_step(graph.extract_citation_edges(articles_df))
    return (
        _get_publication_journals(articles_df)
        .join(ranks_df, "node", "left")
        .groupBy("journal")
        .agg(
            count("*").alias("n_articles"),
            count("rank").alias("n_cited"),
            coalesce(F.sum("n_citers"), lit(0)).alias("n_citations"),
            coalesce(F.sum("rank"), lit(0.0)).alias("total_rank"),
        )
    )


def compute_journal_flows(articles_df: DataFrame) -> DataFrame:
    """Aggregate citation counts and weight for each pair of citing and cited journals.

    Edges are pre-aggregated by citing journal and target before the join on target, so a highly
    cited paper contributes one row per journal to that join rather than one per citation.
    """
    edges_df = stage(graph.extract_citation_edges(articles_df).drop("source_file"))
    journals_df = _get_publication_journals(articles_df)
    hot_keys = HotKeys.of(edges_df, ["source"])
    citing_journals_df = hot_keys.replicate(
        journals_df.toDF("source", "citing_journal")
    )
    journal_to_paper_df = (
        graph.build_weighted_adjacency_chunks(edges_df, hot_keys)
        .join(citing_journals_df, hot_keys.salted_keys, "left")
        .select("citing_journal", explode("targets").alias("target"), "share")
        .groupBy("citing_journal", "target")
        .agg(count("*").alias("n_citations"), F.sum("share").alias("weight"))
    )
    return (
        HotKeys.of(edges_df, ["target"])
        .join(journal_to_paper_df, journals_df.toDF("target", "cited_journal"), "left")
        .fillna(UNKNOWN_JOURNAL, ["citing_journal", "cited_journal"])
        .groupBy("citing_journal", "cited_journal")
        .agg(F.sum("n_citations").alias("n_citations"), F.sum("weight").alias("weight"))
    )


def compute_author_impact(files_df: DataFrame) -> DataFrame:
    """Compute ``n_articles``, ``n_citations``, ``total_rank`` and ``h_index`` per ``author``.

    Only the latest record of each citing or cited publication is used, and every co-author gets
    full credit for a paper. Papers are pre-aggregated by author and citation count, so a very
    common name does not skew the h-index window.
    """
    latest_df = get_latest_changes(
        get_change_records(
            parse_and_validate(files_df, ["author_list", "reference_ids"])
        )
    )
    papers_df = stage(
        latest_df.filter(~col("is_deleted")).select(
            col("pmid").alias("node"),
            array_distinct("author_list").alias("authors"),
            parse_cited_ids(col("reference_ids")).alias("targets"),
        )
    )
    ranks_df = graph.compute_pagerank_step(
        papers_df.select("node", explode("targets")).toDF("source", "target")
    )
    citation_histogram_df = (
        papers_df.join(ranks_df, "node", "left")
        .fillna(0, ["n_citers", "rank"])
        .select(explode("authors").alias("author"), "n_citers", "rank")
        .groupBy("author", "n_citers")
        .agg(count("*").alias("n"), F.sum("rank").alias("rank"))
    )
    cumulative_papers = F.sum("n").over(
        Window.partitionBy("author").orderBy(desc("n_citers"))
    )
    return (
        citation_histogram_df.withColumn("h", least("n_citers", cumulative_papers))
        .groupBy("author")
        .agg(
            F.sum("n").alias("n_articles"),
            F.sum(col("n") * col("n_citers")).alias("n_citations"),
            F.sum("rank").alias("total_rank"),
            F.max("h").cast("int").alias("h_index"),
        )
    )


def compute_heading_cooccurrence(files_df: DataFrame) -> DataFrame:
    """Compute counts and ``lift`` for each pair of subject headings that share a publication.

    Lift is the ratio of observed co-occurrences to those expected under independence. Only the
    latest record of each publication is used, and headings are matched exactly. Pairs are
    pre-aggregated within each task, so a very common heading does not inflate the shuffle.
    """
    latest_df = get_latest_changes(
        get_change_records(parse_and_validate(files_df, ["heading_list"]))
    ).filter(~col("is_deleted"))
    headings = sort_array(array_distinct("heading_list")).alias("items")
    headings_df = stage(latest_df.filter(size("heading_list") > 0).select(headings))
    counts_df = (
        headings_df.select(explode("items"))
        .groupBy("col")
        .count()
        .toDF("heading_a", "n_a")
    )
    lookup_a = Lookup(stage(counts_df), "heading_a")
    lookup_b = lookup_a.renamed({"heading_a": "heading_b", "n_a": "n_b"})
    pairs_df = lookup_a.ready(
        count_pairs(headings_df).toDF("heading_a", "heading_b", "n_both")
    )
    lift = col("n_both") / col("n_a") * headings_df.count() / col("n_b")
    return lookup_b.join(lookup_a.join(pairs_df)).select(
        *pairs_df.columns, "n_a", "n_b", lift.alias("lift")
    )
