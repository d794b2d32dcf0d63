"""Tests that compare HNSW nearest-neighbour search with brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from citeloom.llm.queries import nearest_embeddings
from citeloom.llm.small_world import Graph
from citeloom.llm.vector_index import Hnsw, VectorIndex
from tests.llm.embeddings import (
    make_vectors_with_duplicates,
    make_embeddings_df,
    make_embedding_rows,
    with_invalid_rows,
)
from tests.support import assert_same_rows, get_physical_plan, table, collect_tuples


def brute_force_search(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    expected = []
    for query_id, query, _ in queries:
        scores = np.cumsum(vectors * query, axis=1)[:, -1]
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query_id][:k]
        expected += [
            (query_id, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)
        ]
    return expected


def validate_and_compute_recall(
    actual: list[tuple], rows: list[tuple], k: int = 20
) -> float:
    """Return recall@k, asserting each query has ``k`` distinct, sorted, exactly scored results."""
    vectors = {row[0]: np.array(row[1]) for row in rows}
    results = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(actual):
        assert (
            score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
            and vec_id != query_id
        )
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id])
    assert all(
        hits == sorted(set(hits)) and len(hits) == k for hits in results.values()
    )
    expected = brute_force_search(rows, [row for row in rows if row[0] % 20 == 0], k)
    assert len(actual) == len(expected)
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_nearest_embeddings_query_has_high_recall_without_joins(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    rows = [tuple(row.values()) for row in table(dataset_dir, "embeddings")]
    result_df = nearest_embeddings(spark, dataset_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert validate_and_compute_recall(collect_tuples(result_df), rows) > 0.95
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("kind", ["clumps", "unequal lengths", "far from zero"])
def test_indexes_all_rows_with_high_recall_on_skewed_distributions(spark, kind):
    rng = np.random.default_rng(1)
    vectors = {
        "clumps": make_vectors_with_duplicates(12_000, 32),
        "unequal lengths": rng.normal(size=(12_000, 32))
        * rng.lognormal(size=(12_000, 1)),
        "far from zero": rng.normal(size=(12_000, 32)) + 3,
    }[kind]
    rows = make_embedding_rows(vectors.astype(np.float32))
    embeddings_df = make_embeddings_df(spark, rows)
    index = Hnsw().index(embeddings_df)
    sizes, recalls = zip(*collect_tuples(index.shards.select("n_rows", "recall")))
    assert (
        sum(sizes) == len(rows)
        and max(sizes) < 1.2 * min(sizes)
        and min(recalls) >= 0.95
    )
    assert (
        validate_and_compute_recall(
            collect_tuples(index.search(embeddings_df.filter("vec_id % 20 = 0"))), rows
        )
        > 0.9
    )


def test_lower_degree_graph_uses_wider_beam(spark):
    embeddings_df = make_embeddings_df(
        spark, make_embedding_rows(np.random.default_rng(0).normal(size=(12_000, 48)))
    )
    low_degree_df, high_degree_df = (
        Hnsw(degree).index(embeddings_df).shards.agg({"beam": "sum"})
        for degree in (4, 16)
    )
    assert low_degree_df.first()[0] > 2 * high_degree_df.first()[0]


def test_handles_edge_case_rows_ties_and_duplicates(spark):
    grid = [
        vector
        for vector in np.random.default_rng(0).integers(-2, 3, (300, 3))
        if vector.any()
    ]
    rows = [
        *make_embedding_rows(grid),
        (-(2**63), [3e38, 0.0, 0.0], 0),
        (2**63 - 1, [0.0, 1e-30, 0.0], None),
    ]
    rows = [
        (vec_id, np.float32(vector).tolist(), label) for vec_id, vector, label in rows
    ]
    unsearchable_rows = [(500, [0.0, -0.0, 0.0], 0), (None, [1.0, 1.0, 1.0], 0)]
    embeddings_df = make_embeddings_df(
        spark, with_invalid_rows([*rows, *rows[:50], *unsearchable_rows])
    )
    assert_same_rows(
        Hnsw().index(embeddings_df).search(embeddings_df),
        brute_force_search(rows, rows, 20),
    )


def test_different_vectors_with_same_id_are_separate_candidates(spark):
    rows = [(1, [1.0], 0), (1, [2.0], 0), (2, [3.0], 0)]
    embeddings_df = make_embeddings_df(spark, rows)
    expected = [(1, 1, 2, 6.0), (1, 2, 2, 3.0), (2, 1, 1, 6.0), (2, 2, 1, 3.0)]
    assert_same_rows(Hnsw().index(embeddings_df).search(embeddings_df), expected)


@pytest.mark.parametrize("n", [0, 1, 2, 15])
def test_table_smaller_than_k_returns_all_other_rows(spark, n):
    rows = make_embedding_rows(np.random.default_rng(0).normal(size=(n, 4)))
    embeddings_df = make_embeddings_df(spark, rows, "double")
    assert_same_rows(
        Hnsw().index(embeddings_df).search(embeddings_df),
        brute_force_search(rows, rows, 20),
    )


def test_results_are_independent_of_partitioning_batch_size_and_save_load(
    spark, tmp_path
):
    rows = make_embedding_rows(make_vectors_with_duplicates(6_000, 16))
    hnsw = Hnsw(shard_values=2_000)
    embeddings_df = make_embeddings_df(spark, rows)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = collect_tuples(hnsw.index(embeddings_df).search(queries_df))
    assert validate_and_compute_recall(expected, rows) > 0.9
    hnsw.index(embeddings_df.repartition(5)).save(index_dir := str(tmp_path / "index"))
    loaded_index = VectorIndex.load(spark, index_dir)
    assert loaded_index.shards.count() == 48
    assert_same_rows(loaded_index.search(queries_df, batch_values=1_000), expected)
    assert loaded_index.search(make_embeddings_df(spark, [(0, [1.0], 0)])).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        loaded_index.save(index_dir)


def test_graph_layers_have_bounded_degree_and_search_scores_few_nodes(monkeypatch):
    points = np.random.default_rng(0).normal(size=(5_000, 4)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    original_graph = Graph.over(points, 8)
    original_graph.insert(0, len(points))
    graph = Graph.over(points, 8, original_graph.flat())
    shapes = [layer.shape for layer in graph.layers]
    assert shapes == [(5_000, 16), (625, 8), (79, 8), (10, 8), (2, 8)]
    assert all(0 <= layer.min() and layer.max() < len(layer) for layer in graph.layers)
    assert sorted(graph.search(points[:1], len(points))[0]) == list(range(len(points)))

    scored_counts, original_scores = [], Graph.scores
    monkeypatch.setattr(
        Graph,
        "scores",
        lambda *args: scored_counts.append(args[1].size) or original_scores(*args),
    )
    assert (graph.search(points, 8)[:, 0] == np.arange(len(points))).mean() > 0.99
    assert sum(scored_counts) < 0.1 * len(points) ** 2
