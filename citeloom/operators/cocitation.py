"""Exact top-k co-citation counts for reference lists of any length.

A reference list of ``n`` papers produces ``n**2`` pairs. Most lists are short, so each is shuffled
to the papers it cites. Each task counts the co-cited papers (partners) locally and emits only the
top-k candidates.

Long lists are not expanded into pairs. Papers that appear in exactly the same long lists form an
equivalence class, called a *circle*, and those lists add the same count to every pair between two
circles. A paper's top-k partners are therefore among its short-list partners and the first few
members of the circles that overlap most with its own.

Those circles are found by comparing the circles of each long list pairwise, using tiled matrix
products that emit only the top matches per circle. This is quadratic when many long lists overlap,
so the number of comparisons is checked first and must not exceed ``citeloom.circlePairs``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from citeloom.limits import (
    CIRCLE_PAIRS,
    SHORT_LIST,
    TASK_CITERS,
    TILE_CIRCLES,
    get_shuffle_partitions,
)
from citeloom.operators.joins import Lookup
from citeloom.operators.ordering import add_row_index, top_k_per_group
from citeloom.operators.tokens import repartition_by_document
from citeloom.storage import stage

_BATCH_SIZE = 256
_BOTH_IN_LONG_LISTS = "own % 2 = 1 AND code % 2 = 1"
_CODE_BITS = 40
_PARTNER_SCHEMA = "node string, own long, code long, n_shared long, place int"


def top_k_co_cited(edges: DataFrame, k: int = 10) -> DataFrame:
    """Return each paper's ``k`` most co-cited papers as ``(node, place, related, n_shared)``.

    Ties are broken by ascending id in code point order.
    """
    pairs = stage(edges.select("source", col("target").alias("node")).distinct())
    is_long = col("count") > SHORT_LIST.of(edges.sparkSession)
    long_sources = stage(pairs.groupBy("source").count().filter(is_long))
    long_lookup = Lookup(long_sources.selectExpr("source", "1 AS in_long"), "source")
    code_lookup = Lookup(_assign_paper_codes(long_lookup.join(pairs, "left")), "node")
    postings = _postings(code_lookup.join(long_lookup.join(pairs, "left_anti")))
    non_hub_postings = postings.filter("NOT is_hub")
    hub_partners = _find_hub_partners(postings.filter("is_hub"), k)
    id_lookup = code_lookup.narrowed(
        ["bigint(code) AS code", "node AS related"], "code"
    )

    def add_related_ids(partners: DataFrame) -> DataFrame:
        return id_lookup.join(id_lookup.ready(partners))

    output_cols = "node", "place", "related", "n_shared"
    if long_sources.isEmpty():
        return add_related_ids(
            _find_partners(non_hub_postings, k).unionByName(hub_partners)
        ).select(*output_cols)
    # Results for papers that are in no long list are already final, so they need no staging.
    short_top_k = add_related_ids(
        _find_partners(non_hub_postings.filter("own % 2 = 0"), k)
    )
    remaining = stage(
        add_related_ids(
            _find_partners(non_hub_postings.filter("own % 2 = 1"), k).unionByName(
                hub_partners
            )
        )
    )
    count_cols = ("node", "related", "n_shared")
    is_partial = expr(_BOTH_IN_LONG_LISTS)
    complete, partial = (
        remaining.filter(condition).select(*count_cols)
        for condition in (~is_partial, is_partial)
    )
    long_pairs = long_lookup.join(pairs, "left_semi")
    counts = complete.union(_with_long_lists(partial, long_pairs, k))
    remaining_top_k = top_k_per_group(
        counts, ["node"], [desc("n_shared"), "related"], k
    )
    return short_top_k.select(*output_cols).union(remaining_top_k.select(*output_cols))


def count_pairs(lists: DataFrame) -> DataFrame:
    """Count the sorted ``items`` arrays that contain each pair, as ``(first, second, count)``."""
    exploded = lists.select("items", posexplode("items").alias("pos", "first"))
    second_item = explode(F.slice("items", col("pos") + 2, size("items"))).alias(
        "second"
    )
    return exploded.select("first", second_item).groupBy("first", "second").count()


def _assign_paper_codes(pairs: DataFrame) -> DataFrame:
    """Encode paper ids as integers, returning ``(node, code, is_hub)``.

    Codes preserve id order and are odd for papers that appear in a long list.
    """
    citations = pairs.fillna(0, "in_long")
    is_hub = count_if(col("in_long") == 0) > TASK_CITERS.of(citations.sparkSession)
    papers = citations.groupBy("node").agg(
        F.max("in_long").alias("in_long"), is_hub.alias("is_hub")
    )
    indexed = add_row_index(papers, ["node"], "number")
    code = expr("2 * number + in_long").cast(
        "int" if indexed.count() < 1 << 30 else "long"
    )
    return indexed.select("node", code.alias("code"), "is_hub")


def _postings(encoded_pairs: DataFrame) -> DataFrame:
    """Return ``(codes, node, own, is_hub)``, repeating each short list's codes per cited paper."""
    cited = collect_list(struct("node", col("code").alias("own"), "is_hub")).alias(
        "cited"
    )
    lists = stage(
        encoded_pairs.groupBy("source")
        .agg(cited)
        .filter(size("cited") > 1)
        .drop("source")
    )
    return lists.select(col("cited.own").alias("codes"), inline("cited"))


def _find_partners(postings: DataFrame, k: int) -> DataFrame:
    """Count the short lists that each ``node`` (code ``own``) shares with each partner ``code``.

    When both codes are odd, long lists may increase the count, so all such pairs are kept and
    their ``place`` is not meaningful. Other pairs are limited to the top ``k`` per paper.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_count_partners(batch, k) for batch in _rebatch_by_paper(batches))

    partitioned = repartition_by_document(postings.drop("is_hub"), ["own"])
    return partitioned.sortWithinPartitions("own").mapInArrow(
        count_partition, _PARTNER_SCHEMA
    )


def _find_hub_partners(postings: DataFrame, k: int) -> DataFrame:
    """Like ``_find_partners``, for papers in too many short lists to count in a single task."""
    pairs = postings.select("node", "own", explode("codes").alias("code"))
    counts = (
        pairs.filter("own != code")
        .groupBy(*pairs.columns)
        .agg(count("*").alias("n_shared"))
    )
    keyed_counts = counts.withColumn(
        "undecided", expr(f"if({_BOTH_IN_LONG_LISTS}, code, NULL)")
    )
    top_k = top_k_per_group(
        keyed_counts, ["own", "undecided"], [desc("n_shared"), "code"], k
    )
    return top_k.drop("undecided")


def _rebatch_by_paper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``own`` so that no paper's rows span multiple batches."""
    buffered = []
    for batch in batches:
        own_codes = batch["own"].to_numpy()
        if split_idx := int(np.searchsorted(own_codes, own_codes.max(initial=0))):
            yield pa.concat_batches([*buffered, batch.slice(0, split_idx)])
            buffered = []
        buffered.append(batch.slice(split_idx))
    if buffered:
        yield pa.concat_batches(buffered)


def _count_partners(rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    own_codes, first_idx, paper_idx = np.unique(
        rows["own"].to_numpy(), return_index=True, return_inverse=True
    )
    keys = (paper_idx << _CODE_BITS).repeat(
        pc.list_value_length(rows["codes"]).to_numpy()
    )
    keys, counts = np.unique(
        keys + pc.list_flatten(rows["codes"]).to_numpy(), return_counts=True
    )
    paper_idx = keys >> _CODE_BITS
    codes = keys & ((1 << _CODE_BITS) - 1)
    own_codes = own_codes.astype(np.int64)[paper_idx]
    is_partner = own_codes != codes
    is_final = own_codes & codes & 1 == 0

    final_idx = np.flatnonzero(is_partner & is_final)
    final_idx = final_idx[
        np.argsort(
            (paper_idx[final_idx] << _CODE_BITS) - counts[final_idx], kind="stable"
        )
    ]
    sizes = np.bincount(paper_idx[final_idx])
    ranks = np.zeros(len(keys), np.int32)
    ranks[final_idx] = (
        1 + np.arange(len(final_idx)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    )
    selected_idx = np.flatnonzero(is_partner & (ranks <= k))
    numeric_cols = (
        column[selected_idx] for column in (own_codes, codes, counts, ranks)
    )
    nodes = rows["node"].take(first_idx[paper_idx[selected_idx]])
    return pa.record_batch(
        [nodes, *numeric_cols], ["node", "own", "code", "n_shared", "place"]
    )


def _with_long_lists(
    short_counts: DataFrame, long_pairs: DataFrame, k: int
) -> DataFrame:
    """Add candidates found only in long lists, then add long-list counts to every candidate."""
    citers = long_pairs.groupBy("node").agg(
        sort_array(collect_list("source")).alias("citers")
    )
    members = stage(citers)
    # Only the first k + 1 members of a circle can reach a paper's top k through long lists alone.
    first_members = top_k_per_group(members, ["citers"], ["node"], k + 1).groupBy(
        "citers"
    )
    agg_exprs = F.min("node").alias("circle"), collect_list("node").alias("firsts")
    circles = stage(first_members.agg(*agg_exprs))

    top_overlaps = stage(_top_k_overlapping_circles(circles.drop("firsts"), k + 1))
    overlap_members = Lookup(
        circles.drop("citers").toDF("other", "firsts"), "other"
    ).join(top_overlaps)
    circle_candidates = overlap_members.select(
        "circle", "count", explode("firsts").alias("related")
    )
    top_candidates = top_k_per_group(
        circle_candidates, ["circle"], [desc("count"), "related"], k + 1
    )
    candidate_lookup = Lookup(
        stage(top_candidates.join(circles, "circle").select("citers", "related")),
        "citers",
    )
    long_candidates = (
        candidate_lookup.join(members)
        .filter("node != related")
        .select("node", "related", lit(0))
    )

    node_lookup = Lookup(members, "node")
    related_lookup = node_lookup.renamed({"node": "related", "citers": "their_citers"})
    candidates = (
        short_counts.union(long_candidates)
        .groupBy("node", "related")
        .agg(F.sum("n_shared").alias("n"))
    )
    n_shared_long = coalesce(
        array_size(array_intersect("citers", "their_citers")), lit(0)
    )
    with_citers = related_lookup.join(
        node_lookup.join(node_lookup.ready(candidates), "left"), "left"
    )
    return with_citers.select(
        "node", "related", (col("n") + n_shared_long).alias("n_shared")
    )


def _top_k_overlapping_circles(circles: DataFrame, k: int) -> DataFrame:
    """Return ``(circle, other, count)`` for each circle's top ``k`` by shared long lists."""
    spark = circles.sparkSession
    postings = circles.select("*", explode("citers").alias("source"))
    sizes = stage(postings.groupBy("source").count())
    (n_pairs,) = sizes.agg(F.sum(F.pow("count", 2))).first()
    if n_pairs > CIRCLE_PAIRS.of(spark):
        raise ValueError(
            f"Long lists need {n_pairs:.3g} comparisons, over {CIRCLE_PAIRS.key}."
        )

    n_chunks = ceil(col("count") / TILE_CIRCLES.of(spark))
    chunked = (
        Lookup(sizes, "source")
        .join(postings)
        .select(
            *postings.columns,
            pmod(xxhash64("circle"), n_chunks).alias("own"),
            explode(sequence(lit(0), n_chunks - 1)).alias("facing"),
        )
    )
    row_groups, column_groups = (
        chunked.toDF(*chunked.columns)
        .repartition(get_shuffle_partitions(spark), *tile_keys)
        .groupBy(*tile_keys)
        for tile_keys in (("source", "own", "facing"), ("source", "facing", "own"))
    )
    overlaps = row_groups.cogroup(column_groups).applyInArrow(
        lambda left, right: _top_k_in_tile(left, right.sort_by("circle"), k),
        "circle string, other string, count long",
    )
    # Several lists may emit the same pair. dense_rank makes the duplicates count as one result.
    window = Window.partitionBy("circle").orderBy(desc("count"), "other")
    return (
        overlaps.withColumn("place", dense_rank().over(window))
        .filter(f"place <= {k}")
        .distinct()
    )


def _top_k_in_tile(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """Return each left circle's top ``k`` right circles by overlap, breaking ties by row order."""
    list_ids = pc.unique(pc.list_flatten(right["citers"]))
    n_right = len(right)

    def get_membership_coords(circles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        list_idx = (
            pc.index_in(pc.list_flatten(circles["citers"]), list_ids)
            .fill_null(-1)
            .to_numpy()
        )
        return (
            np.arange(len(circles)).repeat(pc.list_value_length(circles["citers"])),
            list_idx,
        )

    def build_incidence_matrix(
        rows: np.ndarray, list_idx: np.ndarray, selected_lists: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((rows[-1] + 1, len(selected_lists)), np.float32)
        mask = np.isin(list_idx, selected_lists)
        matrix[rows[mask], np.searchsorted(selected_lists, list_idx[mask])] = 1
        return matrix

    right_coords = get_membership_coords(right)
    top_keys = np.empty((len(left), min(k, n_right)), np.int64)
    for start in range(0, len(left) if n_right else 0, _BATCH_SIZE):
        left_coords = get_membership_coords(left.slice(start, _BATCH_SIZE))
        shared_lists = np.unique(left_coords[1])
        chunks = np.split(
            shared_lists, range(_BATCH_SIZE, len(shared_lists), _BATCH_SIZE)
        )
        overlaps = sum(
            build_incidence_matrix(*left_coords, chunk)
            @ build_incidence_matrix(*right_coords, chunk).T
            for chunk in chunks
        )
        sort_keys = np.arange(n_right) - n_right * overlaps.astype(np.int64)
        sort_keys.partition(top_keys.shape[1] - 1)
        top_keys[start : start + _BATCH_SIZE] = sort_keys[:, : top_keys.shape[1]]
    neg_counts, right_idx = np.divmod(top_keys.ravel(), max(n_right, 1))
    circles = left["circle"].take(np.arange(len(left)).repeat(top_keys.shape[1]))
    return pa.table(
        {
            "circle": circles,
            "other": right["circle"].take(right_idx),
            "count": -neg_counts,
        }
    )
