import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from citeloom import limits
from citeloom.operators import cocitation, graph
from citeloom.operators.cocitation import top_k_co_cited
from citeloom.plans import graph as plans
from citeloom.storage import create_local_df, stage
from tests.support import assert_same_rows, get_physical_plan, table, collect_tuples


def make_edges_df(spark, pairs):
    return create_local_df(
        spark, [tuple(map(str, pair)) for pair in pairs], "source string, target string"
    )


def test_pagerank_step_splits_rank_across_distinct_targets(spark):
    ranks = graph.compute_pagerank_step(
        make_edges_df(spark, [(1, 10), (1, 10), (1, 11), (2, 10), (3, 3)])
    )
    assert_same_rows(ranks, [("10", 2, 1.5), ("11", 1, 0.5), ("3", 1, 1.0)])


def test_pagerank_and_adjacency_lists_handle_skewed_edges(spark, at_scale):
    pairs = (
        [(0, n) for n in range(300)] + [(n, 7) for n in range(1, 301)] + [(1, 8)] * 300
    )
    expected = {str(n): [1, 1 / 300] for n in range(300)}
    expected["7"], expected["8"] = [301, 299.5 + 1 / 300], [2, 0.5 + 1 / 300]
    edges = make_edges_df(spark, pairs)
    assert_same_rows(
        graph.compute_pagerank_step(edges),
        [(node, *rest) for node, rest in expected.items()],
    )
    adjacency = {
        node: neighbors
        for node, neighbors, _ in collect_tuples(graph.build_adjacency_lists(edges))
    }
    assert (adjacency["0"], adjacency["1"], len(adjacency)) == (
        sorted(expected),
        ["7", "8"],
        301,
    )


def test_edge_targets_must_be_ascii_digits(spark):
    reference_ids = " 1 ,\xa0007\u2009,,10.1/x,2,-3,4.0,７,5 6,99999999999999999999,2"
    schema = "source_file string, pmid string, reference_ids string"
    articles = create_local_df(
        spark, [("f", "\tp ", reference_ids), ("f", "q", ""), ("f", "r", None)], schema
    )
    valid_targets = ["1", "007", "2", "99999999999999999999", "2"]
    assert_same_rows(
        graph.extract_citation_edges(articles),
        [("f", "p", target) for target in valid_targets],
    )
    assert graph.filter_valid_edges(
        make_edges_df(spark, [(1, "2\n"), (1, " 2"), ("", 2)])
    ).isEmpty()


@pytest.mark.parametrize("iterations", [1, 4])
def test_damped_pagerank_matches_power_iteration(spark, iterations):
    pairs = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 3), (3, 4), (5, 4)]
    adjacency = np.zeros((6, 6))
    for source, target in pairs:
        adjacency[target, source] = 1
    adjacency[:, 4] = 1
    ranks = np.ones(6)
    for _ in range(iterations):
        ranks = 0.15 + 0.85 * (adjacency / adjacency.sum(axis=0)) @ ranks
    result = graph.compute_damped_pagerank(make_edges_df(spark, pairs * 2), iterations)
    assert_same_rows(result, zip(map(str, range(6)), ranks.tolist()))


@pytest.mark.parametrize("links_per_task", [100, 10**6])
def test_connected_components_handle_long_chains_and_hubs(
    spark, settings, links_per_task
):
    settings(limits.LINKS_PER_TASK, links_per_task)
    chain = random.Random(0).sample(range(9, 400), 391)
    hub_edges = [(n, 900) for n in range(1000, 1200)]
    pairs = [*pairwise(chain), *hub_edges, *hub_edges, (900, 1000), (5, 5), ("007", 7)]
    components = [
        (chain, "10", 390),
        ([900, *range(1000, 1200)], "1000", 201),
        ([5], "5", 1),
        (["007", 7], "007", 1),
    ]
    expected = [
        (str(node), min_id, len(nodes), n)
        for nodes, min_id, n in components
        for node in nodes
    ]
    assert_same_rows(
        graph.find_connected_components(make_edges_df(spark, pairs)), expected
    )


@pytest.mark.parametrize(
    ("short_list", "tile"), [(0, 4_096), (0, 9), (12, 1), (1000, 4_096)]
)
def test_co_citation_is_exact_for_any_list_length_threshold(
    spark, settings, short_list, tile
):
    settings(limits.SHORT_LIST, short_list)
    settings(limits.TILE_CIRCLES, tile)
    rng = random.Random(0)
    ref_lists = [
        rng.sample(range(150), n)
        for n in [120, 90, 40, 1, *rng.choices(range(2, 9), k=30)]
    ]
    pair_counts = defaultdict(Counter)
    for cited in ref_lists:
        for node, other in permutations(map(str, cited), 2):
            pair_counts[node][other] += 1
    expected = [
        (node, rank, other, n)
        for node, counts in pair_counts.items()
        for rank, (other, n) in enumerate(
            Counter(dict(sorted(counts.items()))).most_common(4), 1
        )
    ]
    edges = make_edges_df(
        spark,
        [(source, n) for source, cited in enumerate(ref_lists) for n in cited * 2],
    )
    assert_same_rows(top_k_co_cited(edges, k=4), expected)


def test_co_citation_of_overlapping_long_lists_is_exact_or_fails_fast(spark, settings):
    is_cited = np.random.default_rng(0).random((16, 4_000)) < 0.5
    edges = make_edges_df(spark, np.argwhere(is_cited) + [0, 1_000])
    pair_counts = is_cited.T.astype(np.float32) @ is_cited - 17 * np.eye(
        4_000, dtype=np.float32
    )
    top_indices = np.argsort(-pair_counts.astype(np.int8), axis=1, kind="stable")[
        :, :10
    ]
    expected = [
        (str(1_000 + node), rank + 1, str(1_000 + other), int(pair_counts[node, other]))
        for (node, rank), other in np.ndenumerate(top_indices)
    ]
    assert_same_rows(top_k_co_cited(edges), expected)
    settings(limits.CIRCLE_PAIRS, 10**7)
    with pytest.raises(ValueError, match="comparisons"):
        top_k_co_cited(edges)


def test_long_list_matching_skips_pairs_outside_long_lists(
    spark, settings, monkeypatch
):
    settings(limits.SHORT_LIST, 10)
    settings(limits.TASK_CITERS, 25)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    matched_nodes = []
    with_long_lists = cocitation._with_long_lists
    ref_lists = [
        range(12),
        *([n % 2 * 40, *rng.sample(range(1, 40), 7)] for n in range(100)),
    ]
    pair_counts = Counter(
        pair for cited in ref_lists for pair in permutations(map(str, cited), 2)
    )
    rows_by_node = defaultdict(list)
    for (node, other), n in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        rows_by_node[node].append((node, len(rows_by_node[node]) + 1, other, n))

    def spy_with_long_lists(short_pairs, *args):
        matched_nodes.extend(
            int(node_id) for row in collect_tuples(short_pairs) for node_id in row[:2]
        )
        return with_long_lists(short_pairs, *args)

    monkeypatch.setattr(cocitation, "_with_long_lists", spy_with_long_lists)
    edges = make_edges_df(
        spark, [(source, n) for source, cited in enumerate(ref_lists) for n in cited]
    )
    assert_same_rows(
        top_k_co_cited(edges),
        [row for rows in rows_by_node.values() for row in rows[:10]],
    )
    assert max(matched_nodes) == 11


def reference_top_cooccurrences(ref_lists) -> list[tuple]:
    pair_counts = Counter(
        pair for cited in ref_lists for pair in permutations(map(str, cited), 2)
    )
    rows_by_node = defaultdict(list)
    for (node, other), n in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        rows_by_node[node].append((node, len(rows_by_node[node]) + 1, other, n))
    return [row for rows in rows_by_node.values() for row in rows[:10]]


@pytest.mark.parametrize("long_lists", [[], [range(14)]])
def test_co_citation_does_not_stage_final_results(
    spark, settings, monkeypatch, long_lists
):
    settings(limits.SHORT_LIST, 12)
    ref_lists = [
        *long_lists,
        *(range(start, start + 12) for start in range(0, 400, 10)),
    ]
    staged_counts = []

    def spy_stage(df):
        staged_df = stage(df)
        staged_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(cocitation, "stage", spy_stage)
    edges = make_edges_df(
        spark, [(source, n) for source, cited in enumerate(ref_lists) for n in cited]
    )
    assert_same_rows(top_k_co_cited(edges), reference_top_cooccurrences(ref_lists))
    assert max(staged_counts) == edges.count()


@pytest.mark.parametrize("short_list", [4, 100])
def test_co_citation_handles_null_ids_duplicates_and_hubs(
    spark, settings, either_path, short_list
):
    settings(limits.SHORT_LIST, short_list)
    settings(limits.TASK_CITERS, 2)
    ref_lists = {
        None: [1, 2, 7, 8, 9],
        "": [0, 1],
        "a": [1, 2, 3, 4, 5, "007"],
        "b": [6],
        "c": [],
    }
    ref_lists |= {f"d{n}": [0, 1, n] for n in range(2, 16)}
    rows = [(source, str(n)) for source, cited in ref_lists.items() for n in cited]
    rows += [(source, None) for source in ref_lists]
    edges = create_local_df(spark, rows * 2, "source string, target string")
    assert_same_rows(
        top_k_co_cited(edges), reference_top_cooccurrences(ref_lists.values())
    )
    assert top_k_co_cited(edges.limit(0)).isEmpty()


def test_empty_graph_has_no_ranks(spark):
    empty_edges = make_edges_df(spark, [])
    assert graph.compute_damped_pagerank(empty_edges, iterations=2).isEmpty()
    assert graph.compute_rank_quantiles(
        graph.compute_pagerank_step(empty_edges)
    ).isEmpty()


def test_pagerank_plan_prunes_columns_and_avoids_python_udfs_and_cross_joins(
    spark, data_dir
):
    plan = get_physical_plan(plans.pagerank_step(spark, data_dir))
    assert not any(
        keyword in plan
        for keyword in ("source_file", "Python", "NestedLoop", "Cartesian")
    )


def test_rank_quantiles_are_within_error_bounds(spark, data_dir):
    ranks = sorted(
        rank for _, rank in collect_tuples(plans.pagerank_step(spark, data_dir))
    )
    quantiles = sorted(collect_tuples(plans.rank_quantiles(spark, data_dir)))
    assert [row[:2] for row in quantiles] == [
        (q, len(ranks)) for q in (500, 900, 990, 999)
    ]
    for per_mille, n, rank in quantiles:
        first = bisect_left(ranks, rank - 1e-9) + 1
        last = bisect_right(ranks, rank + 1e-9)
        assert first <= last
        assert first - 1 - n / 5000 <= n * per_mille / 1000 <= last + 1 + n / 5000


def test_size_estimates_are_within_five_percent(spark, data_dir):
    edges_by_group = defaultdict(list)
    for source, target, source_file in (
        row.values() for row in table(data_dir, "edges")
    ):
        if source and target and target.isascii() and target.isdigit():
            edges_by_group[False, source_file].append((source, target))
            edges_by_group[True, ""].append((source, target))
    estimates = collect_tuples(plans.graph_size_estimate(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in edges_by_group.items()
    )
    for is_total, source_file, _, *approx_counts in estimates:
        group_edges = edges_by_group[is_total, source_file]
        exact_counts = [
            len(set(column)) for column in (*zip(*group_edges), group_edges)
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)
