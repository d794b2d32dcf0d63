"""Citation graph operators: edge extraction and cleaning, degrees and PageRank.

Edges have two string columns, ``source`` (the citing paper) and ``target`` (the cited paper). The
operators accept duplicate rows and count each pair once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from citeloom.functions.edges import (
    edge_error_reason,
    edge_source,
    edge_target,
    is_publication_id,
)
from citeloom.functions.text import is_non_empty, trim_white_space
from citeloom.operators.components import component_roots
from citeloom.operators.joins import SALT_COL, HotKeys, Lookup
from citeloom.operators.ordering import rounded_score_desc, top_k_per_group
from citeloom.storage import DoubleBufferedStage, cached, stage

DAMPING_FACTOR = 0.85

# 2**14 registers give distinct counts a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative error of a quantile's position is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 20_000


def extract_citation_edges(articles: DataFrame) -> DataFrame:
    """Return one ``(source_file, source, target)`` row per publication id in a reference list."""
    references = articles.select(
        "source_file",
        trim_white_space(col("pmid")).alias("source"),
        split("reference_ids", ",").alias("pieces"),
    ).select("source_file", "source", explode_outer("pieces").alias("target"))
    return filter_numeric_targets(
        references.withColumn("target", trim_white_space(col("target")))
    )


def filter_numeric_targets(edges: DataFrame) -> DataFrame:
    """Drop edges whose target is not a publication id, such as a DOI."""
    return edges.filter(is_publication_id(col("target")))


def filter_valid_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that have a non-empty source and a numeric target."""
    return filter_numeric_targets(edges).filter(is_non_empty(col("source")))


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``source``, ``target`` and ``reason`` (null for valid edges)."""
    line = col("line_text")
    return lines.withColumns(
        {
            "source": edge_source(line),
            "target": edge_target(line),
            "reason": edge_error_reason(line),
        }
    )


def extract_edges_from_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into edges, skipping headers and malformed lines."""
    return (
        parse_edge_lines(lines)
        .filter(col("reason").isNull())
        .drop("line_text", "reason")
    )


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, counting the rows and source files that contain each pair."""
    return edges.groupBy("source", "target").agg(
        count("*").alias("n_rows"), count_distinct("source_file").alias("n_files")
    )


def build_adjacency_chunks(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Collect each source's distinct ``targets`` into chunks of bounded size.

    A single shuffle both deduplicates and groups the edges. Hot sources are salted by target, so
    their chunks are disjoint; every other source has a single chunk.
    """
    return (
        hot_keys.scatter(edges.select(*hot_keys.keys, "target"), by=["target"])
        .groupBy(*hot_keys.salted_keys)
        .agg(collect_set("target").alias("targets"))
    )


def build_weighted_adjacency_chunks(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Build adjacency chunks with ``share``, the fraction of a source's rank each target gets."""
    chunks = build_adjacency_chunks(edges, hot_keys)
    # At most one row per hot key, which bounds the broadcast size.
    hot_degrees = (
        hot_keys.rows_of(edges)
        .groupBy(*hot_keys.keys)
        .agg(count_distinct("target").alias("out_degree"))
    )
    share = 1.0 / coalesce("out_degree", size("targets"))
    return chunks.join(broadcast(hot_degrees), list(hot_keys.keys), "left").select(
        *hot_keys.salted_keys, "targets", share.alias("share")
    )


def compute_edge_weights(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weight each distinct edge by the inverse of its source's out-degree, per ``by`` group."""
    chunks = build_weighted_adjacency_chunks(edges, HotKeys.of(edges, [*by, "source"]))
    return chunks.select(*by, "source", explode("targets").alias("target"), "share")


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Return one sorted list of targets per source.

    Each output row holds a full adjacency list; all other operators work on chunks instead.
    """
    hot_keys = HotKeys.of(edges, ["source"])
    adjacency = build_adjacency_chunks(edges, hot_keys)
    if hot_keys.table is not None:
        hot_chunks = build_adjacency_chunks(hot_keys.rows_of(edges), hot_keys).groupBy(
            "source"
        )
        merged = hot_chunks.agg(flatten(collect_list("targets")).alias("targets"))
        adjacency = (
            adjacency.filter(col(SALT_COL) == 0).drop(SALT_COL).unionByName(merged)
        )
    return adjacency.select(
        col("source").alias("node"),
        sort_array("targets").alias("neighbors"),
        size("targets").cast("long").alias("out_degree"),
    )


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return each node's in-degree, out-degree and self-citation flag."""
    chunks = build_adjacency_chunks(edges, HotKeys.of(edges, ["source"]))
    endpoints = chunks.withColumn("n_targets", size("targets")).select(
        "source",
        "n_targets",
        posexplode(array_prepend("targets", col("source"))).alias("position", "node"),
    )
    is_target = col("position") > 0
    return endpoints.groupBy("node").agg(
        count_if(is_target).alias("in_degree"),
        F.sum(when(is_target, 0).otherwise(col("n_targets"))).alias("out_degree"),
        bool_or(is_target & (col("node") == col("source"))).alias("cites_itself"),
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (the smallest member id) and component size."""
    pairs = stage(edges.select("source", "target").distinct())
    endpoints = pairs.select(
        posexplode(array("target", "source")).alias("cites", "node")
    )
    nodes = endpoints.groupBy("node").agg(F.sum("cites").alias("out_degree"))
    members = stage(
        nodes.join(component_roots(pairs), "node", "left").select(
            "node", coalesce("root", "node").alias("component"), "out_degree"
        )
    )
    sizes = members.groupBy("component").agg(
        count("*").alias("n_nodes"), F.sum("out_degree").alias("n_edges")
    )
    with_sizes = Lookup(stage(sizes), "component").join(members)
    return with_sizes.select("node", "component", "n_nodes", "n_edges")


def compute_pagerank_step(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run one undamped PageRank step, splitting a rank of 1 evenly over each source's targets.

    Returns ``node``, ``n_citers`` and ``rank`` for each cited node, per ``by`` group.
    """
    return (
        compute_edge_weights(edges, by)
        .groupBy(*by, col("target").alias("node"))
        .agg(count("*").alias("n_citers"), F.sum("share").alias("rank"))
    )


def compute_rank_contributions(edges: DataFrame) -> DataFrame:
    """Return each edge's ``share`` and the fraction of the target's rank that it contributes."""
    weighted_edges = compute_edge_weights(edges)
    ranks = weighted_edges.groupBy("target").agg(F.sum("share").alias("rank"))
    with_ranks = HotKeys.of(edges, ["target"]).join(weighted_edges, ranks, "left")
    rank_fraction = (col("share") / col("rank")).alias("part_of_rank")
    return with_ranks.select("source", "target", "share", rank_fraction)


def compute_damped_pagerank(
    edges: DataFrame, iterations: int = 10, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute PageRank (Brin and Page, 1998), scaled so that the mean rank is 1.

    Each rank is a base value common to all nodes plus the node's damped inflow. Ranks always sum
    to the number of nodes, so the base value can be derived from the total inflow. This
    redistributes the rank of dangling nodes (papers that cite nothing) without enumerating them.
    The edges are shuffled once; later iterations shuffle only the inflows.
    """
    hot_keys = HotKeys.of(edges, ["source"])
    with cached(
        build_weighted_adjacency_chunks(edges, hot_keys).sortWithinPartitions(
            *hot_keys.salted_keys
        )
    ) as chunks:
        endpoints = explode(array_prepend("targets", col("source")))
        nodes = stage(chunks.select(endpoints.alias("source")).distinct())
        n_nodes = nodes.count()
        ranked_chunks, rank, stage_buffer = (
            chunks,
            lit(1.0),
            DoubleBufferedStage(edges.sparkSession),
        )
        if not n_nodes or not iterations:
            return nodes.select("source", rank).toDF("node", "rank")
        for _ in range(iterations):
            contributions = ranked_chunks.select(
                "targets", (rank * col("share") * damping).alias("flow")
            )
            observation = Observation()
            inflows = stage_buffer.stage(
                contributions.select(explode("targets").alias("source"), "flow")
                .groupBy("source")
                .agg(F.sum("flow").alias("inflow"))
                .observe(observation, F.sum("inflow").alias("inflow"))
            )
            rank = coalesce("inflow", lit(0.0)) + (
                1.0 - observation.get["inflow"] / n_nodes
            )
            ranked_chunks = chunks.join(
                hot_keys.replicate(inflows), hot_keys.salted_keys, "left"
            )
    return nodes.join(inflows, "source", "left").select(
        col("source").alias("node"), rank.alias("rank")
    )


def get_top_ranked_nodes(
    ranks: DataFrame, by: Sequence[str] = (), k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-ranked nodes in each group, with their position as ``place``."""
    return top_k_per_group(ranks, by, [rounded_score_desc("rank"), "node"], k)


def compute_rank_quantiles(
    ranks: DataFrame, per_mille: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate rank quantiles, given in thousandths, using a mergeable sketch."""
    fractions = [value / 1000 for value in per_mille]
    summary = ranks.agg(
        count("*").alias("n_nodes"),
        percentile_approx("rank", fractions, _QUANTILE_ACCURACY).alias("ranks"),
    )
    return summary.select("n_nodes", posexplode("ranks").alias("index", "rank")).select(
        lit(list(per_mille))[col("index")].alias("per_mille"), "n_nodes", "rank"
    )


def summarize_rank_history(batch_ranks: DataFrame) -> DataFrame:
    """Summarise each node's ranks over the batches (``batch_ms``) in which it was cited."""
    return batch_ranks.groupBy("node").agg(
        count("*").alias("n_batches"),
        F.min("batch_ms").alias("first_batch_ms"),
        F.max("batch_ms").alias("last_batch_ms"),
        F.sum("rank").alias("total_rank"),
        F.max("rank").alias("peak_rank"),
        max_by("rank", "batch_ms").alias("last_rank"),
    )


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Estimate distinct sources, targets and edges per source file and in total with HyperLogLog.

    The edges are read once and only sketches are shuffled; the total merges the per-file sketches.
    """
    hash_exprs = {
        "n_sources": xxhash64("source"),
        "n_targets": xxhash64("target"),
        "n_edges": xxhash64("source", "target"),
    }
    per_file = edges.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        *(
            hll_sketch_agg(expr, _HLL_LG_CONFIG_K).alias(name)
            for name, expr in hash_exprs.items()
        ),
    )
    total = per_file.agg(
        lit("").alias("source_file"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        *(hll_union_agg(name).alias(name) for name in hash_exprs),
    )
    sketches = per_file.withColumn("is_total", lit(False)).unionByName(
        total.withColumn("is_total", lit(True))
    )
    estimates = (hll_sketch_estimate(name).alias(name) for name in hash_exprs)
    return sketches.select("is_total", "source_file", "n_rows", *estimates)
