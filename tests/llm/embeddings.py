"""Small synthetic embedding tables for tests."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from citeloom.storage import create_local_df

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key part group batch place rank score bands count width query_id anchor_id n".split()

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 1.0],
    [1.0, math.nan, 1.0],
    [math.inf, 1.0, 1.0],
    [1.0, 1.0, -math.inf],
    [1.0, 1.0],
    [1.0] * 5_000,
]


def make_embeddings_df(
    spark: SparkSession, rows, element_type: str = "float", label_type: str = "int"
) -> DataFrame:
    """Build a DataFrame from ``(vec_id, embedding, label)`` rows, adding ``CONFLICTING_COLUMNS``."""
    extra_fields = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    schema = f"vec_id long, embedding array<{element_type}>, label {label_type}, {extra_fields}"
    return create_local_df(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )


def make_embedding_rows(vectors, n_labels: int = 1) -> list[tuple]:
    return [
        (i, list(map(float, vector)), i % n_labels) for i, vector in enumerate(vectors)
    ]


def with_invalid_rows(rows: list[tuple]) -> list[tuple]:
    """Append one invalid row of each kind to ``rows``, whose embeddings must be 3-dimensional."""
    invalid_rows = [
        (1_000_000 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)
    ]
    return [*rows, *invalid_rows, (None, None, None)]


def make_vectors_with_duplicates(n: int, dim: int, seed: int = 0) -> np.ndarray:
    """Generate equal parts duplicates of one vector, near duplicates of a few, and random ones."""
    rng = np.random.default_rng(seed)
    random_vectors = rng.normal(size=(n // 3, dim))
    near_duplicates = random_vectors[rng.integers(0, 5, n // 3)] + 0.05 * rng.normal(
        size=random_vectors.shape
    )
    vectors = np.vstack(
        [np.tile(random_vectors[-1], (n // 3, 1)), near_duplicates, random_vectors]
    ) / math.sqrt(dim)
    return rng.permutation(vectors).astype(np.float32)
