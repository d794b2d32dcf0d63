"""Test topic-mixture neighbours, affinities and embeddings against brute-force references."""

import logging

import numpy as np
import pytest

from citeloom import limits
from citeloom.operators import blocks
from citeloom.plans import topics as plans
from citeloom.storage import create_local_df, stage
from tests.support import (
    assert_same_rows,
    pairwise_squared_distances,
    table,
    compute_trustworthiness,
    collect_tuples,
)


@pytest.fixture(scope="module")
def mixes(spark, data_dir) -> tuple[np.ndarray, np.ndarray]:
    ids = sorted(
        row[0] for row in collect_tuples(plans.dominant_topic(spark, data_dir))
    )
    weights = {row["mix_id"]: row["weights"] for row in table(data_dir, "topic_mixes")}
    return np.array(ids), np.array([weights[mix_id] for mix_id in ids])


def make_points_df(spark, vectors: np.ndarray):
    return create_local_df(
        spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )


def make_vectors_with_ties(n: int) -> np.ndarray:
    """Generate vectors with tied distances: a third are duplicates and a third lie on a grid."""
    rng = np.random.default_rng(0)
    parts = [
        np.full((n // 3, 3), 0.5),
        rng.integers(0, 3, (n // 3, 3)) / 2,
        rng.random((n // 3, 3)),
    ]
    return rng.permutation(np.vstack(parts))


def reference_neighbours(ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    sq_distances = pairwise_squared_distances(vectors)
    nearest = np.argsort(sq_distances, axis=1, kind="stable")[:, : min(k, len(ids) - 1)]
    return [
        (int(ids[i]), rank + 1, int(ids[j]), float(sq_distances[i, j] ** 0.5))
        for (i, rank), j in np.ndenumerate(nearest)
    ]


def reference_affinities(vectors: np.ndarray) -> np.ndarray:
    sq_distances = pairwise_squared_distances(vectors)
    conditional = np.zeros_like(sq_distances)
    for row, row_distances in zip(conditional, sq_distances):
        neighbours = np.argsort(row_distances, kind="stable")[
            : min(90, len(row_distances) - 1)
        ]
        low, high = 1e-9, 1e15
        for _ in range(40):
            beta = (low * high) ** 0.5
            p = np.exp(
                -beta * (row_distances[neighbours] - row_distances[neighbours[0]])
            )
            p /= p.sum()
            exceeds_perplexity = -p @ np.log(p + 1e-300) > np.log(30)
            low, high = (beta, high) if exceeds_perplexity else (low, beta)
        row[neighbours] = p
    return (conditional + conditional.T) / (2 * len(vectors))


def assert_affinities_match_reference(
    affinities_df, ids: np.ndarray, vectors: np.ndarray
) -> None:
    i, j, p = zip(*collect_tuples(affinities_df))
    actual = np.zeros((len(ids), len(ids)))
    np.add.at(actual, (np.searchsorted(ids, i), np.searchsorted(ids, j)), p)
    assert np.count_nonzero(actual) == len(p) and np.array_equal(actual, actual.T)
    assert np.abs(actual - reference_affinities(vectors)).sum() < 1e-4


@pytest.mark.parametrize("cell_points", [40, 10_000])
def test_neighbours_are_exact_for_any_cell_size(
    spark, data_dir, mixes, settings, cell_points
):
    settings(limits.CELL_POINTS, cell_points)
    assert_same_rows(
        plans.topic_neighbours(spark, data_dir), reference_neighbours(*mixes, 90)
    )


def test_tsne_affinities_match_reference(spark, data_dir, mixes):
    assert_affinities_match_reference(plans.tsne_affinities(spark, data_dir), *mixes)


def test_dense_pca_matches_eigendecomposition(spark, data_dir, mixes):
    _, vectors = mixes
    components = np.linalg.eigh(np.cov(vectors.T))[1][:, :-3:-1]
    components *= np.sign(components[np.abs(components).argmax(axis=0), [0, 1]])
    actual = [
        row[2:]
        for row in sorted(collect_tuples(plans.pca_topic_mixes(spark, data_dir)))
    ]
    assert np.array(actual) == pytest.approx(
        (vectors - vectors.mean(axis=0)) @ components, abs=1e-10
    )


@pytest.mark.parametrize(
    ("cell_points", "max_tiles"), [(40, 4_096), (400, 4), (10_000, 4_096)]
)
def test_tsne_layout_preserves_local_structure(
    spark, data_dir, mixes, settings, cell_points, max_tiles
):
    settings(limits.CELL_POINTS, cell_points)
    settings(limits.BROADCAST_TILES, max_tiles)
    ids, vectors = mixes
    rows = np.array(sorted(collect_tuples(plans.tsne_layout(spark, data_dir))))
    assert np.array_equal(rows[:, 0], ids) and np.array_equal(
        rows[:, 1], vectors.argmax(axis=1)
    )
    assert compute_trustworthiness(vectors, rows[:, 2:]) > 0.95
