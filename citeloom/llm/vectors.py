"""Shared helpers for embedding operators: validation, partitioning and tiled cross joins.

An embeddings table has an integer ``vec_id`` column and a numeric array column ``embedding``.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from citeloom.operators import blocks

# Even small tables are split into this many partitions. Partitioning depends only on the data.
MIN_PARTITIONS = 8
_PARTITIONS_PER_TILE = 4


class Shape(NamedTuple):
    """The row count and vector dimension of an embeddings table."""

    n_rows: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> "Shape":
        """Return the shape of the vectors with the most common dimension (the largest on ties)."""
        width_counts = df.groupBy(size("embedding").alias("width")).count()
        most_common = width_counts.agg(F.max(struct("count", "width"))).first()[0]
        return cls(*most_common or (0, 0))

    def fits(self) -> Column:
        return size("embedding") == self.width

    def n_parts(self, values_per_partition: int, min_partitions: int = 1) -> int:
        """Return the partition count that gives about ``values_per_partition`` components each."""
        return max(-(-self.n_rows * self.width // values_per_partition), min_partitions)


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and finite. A null vector or component gives null."""
    values = vector.cast("array<double>")
    is_bounded = (array_min(values) > -math.inf) & (array_max(values) < math.inf)
    return ~array_contains(values, math.nan) & is_bounded


def aggregate_by_partition(
    df: DataFrame, n_partitions: int, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Hash-partition distinct rows and aggregate each ``part`` into one row with ``schema``.

    Deduplicating first prevents a frequent id or vector from skewing a partition.
    """

    def aggregate(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["key"][:1], **func(table.drop_columns("key"))})

    key = pmod(xxhash64(*df.columns), lit(n_partitions)).cast("int")
    partitioned_df = blocks.partition_by_key(
        df.distinct().withColumn("key", key), n_partitions
    )
    return partitioned_df.groupBy("key").applyInArrow(aggregate, f"part int, {schema}")


def cross_join_in_tiles(
    partitions: DataFrame,
    n_partitions: int,
    queries: DataFrame,
    n_batches: int,
    func: Callable[[Iterator[dict], pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cross join query batches with partitions, processing a few partitions per task.

    ``func`` receives the partition rows, as dicts of Arrow scalars, and one query batch. It should
    keep only each query's top matches, so that task input and output do not grow with the tables.
    """
    n_groups = max(
        min(n_partitions, MIN_PARTITIONS), -(-n_partitions // _PARTITIONS_PER_TILE)
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_tile(df: DataFrame, group: Column, batch: Column):
        tiled_df = df.select("*", group.alias("group"), batch.alias("batch"))
        key = (col("batch") * n_groups + col("group")).cast("int")
        keyed_df = tiled_df.select(*df.columns, key.alias("key"))
        return blocks.partition_by_key(keyed_df, n_groups * n_batches).groupBy("key")

    def process_tile(table: pa.Table, batch: pa.Table) -> pa.Table:
        rows = (
            {name: table[name][i] for name in table.column_names}
            for i in range(len(table))
        )
        return func(rows if len(batch) else iter(()), batch)

    batch_id = pmod(xxhash64(*queries.columns), lit(n_batches))
    partition_tiles = group_by_tile(
        partitions, col("part") % n_groups, explode_range(n_batches)
    )
    return partition_tiles.cogroup(
        group_by_tile(queries, explode_range(n_groups), batch_id)
    ).applyInArrow(process_tile, schema)


def serialise_array(array: np.ndarray) -> pa.Array:
    """Serialise an array to a single-row binary Arrow column."""
    return pa.array([array.tobytes()], pa.binary())


def deserialise_array(value: pa.Scalar, dtype: np.dtype | type) -> np.ndarray:
    return np.frombuffer(value.as_py(), dtype)


def top_k_per_query(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Keep each query's top ``k`` of ``(query, id, score)`` arrays; ties go to the smaller id."""
    queries, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, -scores, queries))
    queries = queries[order]
    is_top_k = np.arange(len(order)) - np.searchsorted(queries, queries) < k
    return queries[is_top_k], ids[order[is_top_k]], scores[order[is_top_k]]
