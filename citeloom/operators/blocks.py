"""DataFrames of serialised NumPy arrays, for block-partitioned algorithms.

A block row is ``(key, part, payload)``. Spark shuffles rows by ``key``; ``part`` identifies the
rows within a key and fixes their processing order, so floating-point results do not depend on
shuffle order. A payload consists of arrays and built-in containers, and callers must keep its
size bounded.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeloom.memory import release_memory

BlockRow = tuple[int, int, Any]
PayloadsByPart = dict[int, Any]

# Number of payloads each task combines in a tree reduction.
FAN_IN = 32

_SCHEMA = "key int, part int, payload binary"
_KEYS_PER_TASK = 16


def _serialise_rows(rows: Iterable[BlockRow]) -> pa.Table:
    rows = list(rows)
    return pa.table(
        {
            "key": pa.array([row[0] for row in rows], pa.int32()),
            "part": pa.array([row[1] for row in rows], pa.int32()),
            "payload": pa.array(
                [pickle.dumps(row[2], protocol=5) for row in rows], pa.binary()
            ),
        }
    )


def _deserialise_rows(table: pa.Table | pa.RecordBatch) -> Iterator[BlockRow]:
    for key, part, payload in zip(table["key"], table["part"], table["payload"]):
        yield key.as_py(), part.as_py(), pickle.loads(payload.as_buffer())


def parts(table: pa.Table) -> PayloadsByPart:
    """Return one key's payloads as a dict keyed and ordered by part."""
    return {
        part: payload
        for _, part, payload in sorted(_deserialise_rows(table), key=lambda row: row[1])
    }


def sorted_payloads(table: pa.Table) -> list:
    """Return the payloads sorted by part. Unlike ``parts``, this allows duplicate part numbers."""
    return [
        payload
        for *_, payload in sorted(_deserialise_rows(table), key=lambda row: row[1])
    ]


def create_key_range(spark: SparkSession, n_keys: int) -> DataFrame:
    """Create one block row with a ``None`` payload for each key in ``range(n_keys)``."""
    keys = spark.range(
        0, n_keys, 1, max(min(n_keys, spark.sparkContext.defaultParallelism), 1)
    )
    rows = keys.selectExpr("int(id) AS key", "0 AS part")
    return rows.withColumn("payload", lit(pickle.dumps(None)))


def partition_by_key(
    rows: DataFrame, n_keys: int, min_partitions: int = 1
) -> DataFrame:
    """Assign keys to partitions round-robin. Hash partitioning so few keys would cause skew."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        1, min_partitions, min(n_keys, parallelism), n_keys // _KEYS_PER_TASK
    )
    return rows.repartitionById(n_partitions, "key")


def build_blocks(
    rows: DataFrame,
    n_keys: int,
    func: Callable[[int, pa.Table], Iterable[BlockRow]],
    min_partitions: int = 1,
) -> DataFrame:
    """Group ``rows`` by ``key`` and convert each group to block rows with ``func``."""

    def process_group(table: pa.Table) -> pa.Table:
        serialised = _serialise_rows(func(table["key"][0].as_py(), table))
        release_memory()
        return serialised

    return (
        partition_by_key(rows, n_keys, min_partitions)
        .groupBy("key")
        .applyInArrow(process_group, _SCHEMA)
    )


def each(
    blocks: DataFrame, func: Callable[[int, Any], Iterable[BlockRow]]
) -> DataFrame:
    """Flat-map ``func(key, payload)`` over the block rows without a shuffle."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, _, payload in _deserialise_rows(batch):
                yield from _serialise_rows(func(key, payload)).to_batches()
        release_memory()

    return blocks.mapInArrow(process_partition, _SCHEMA)


def apply_by_key(
    blocks: DataFrame,
    n_keys: int,
    func: Callable[[int, PayloadsByPart], Iterable[BlockRow]],
):
    """Group block rows by key and apply ``func(key, payloads_by_part)`` to each group."""
    return build_blocks(blocks, n_keys, lambda key, table: func(key, parts(table)))


def cogroup_by_key(
    state: DataFrame,
    messages: DataFrame,
    n_keys: int,
    func: Callable[[int, Any, PayloadsByPart], Iterable[BlockRow]],
) -> DataFrame:
    """Apply ``func(key, state_payload, messages_by_part)`` to each row of ``state``.

    ``state`` has one row per key. If it is a cached result of ``partition_by_key``, only the
    messages are shuffled.
    """

    def process_cogroup(state_table: pa.Table, message_table: pa.Table) -> pa.Table:
        messages_by_part = parts(message_table)
        return _serialise_rows(
            row
            for key, _, payload in _deserialise_rows(state_table)
            for row in func(key, payload, messages_by_part)
        )

    partitioned_messages = partition_by_key(messages.toDF(*messages.columns), n_keys)
    return (
        state.groupBy("key")
        .cogroup(partitioned_messages.groupBy("key"))
        .applyInArrow(process_cogroup, _SCHEMA)
    )


def reduce_parts(
    blocks: DataFrame, n_parts: int, max_parts: int, combine: Callable[[list], Any]
) -> DataFrame:
    """Tree-reduce each key's parts, numbered below ``n_parts``, until at most ``max_parts`` remain."""

    def reduce_branch(table: pa.Table) -> pa.Table:
        branch = table["part"][0].as_py() // FAN_IN
        return _serialise_rows(
            [(table["key"][0].as_py(), branch, combine(sorted_payloads(table)))]
        )

    while n_parts > max(max_parts, 1):
        branches = blocks.withColumn("branch", floor(col("part") / FAN_IN))
        blocks = branches.groupBy("key", "branch").applyInArrow(reduce_branch, _SCHEMA)
        n_parts = -(-n_parts // FAN_IN)
    return blocks


def collect(blocks: DataFrame) -> dict[int, list]:
    """Collect each key's payloads to the driver in part order. Callers must bound the total size."""
    payloads: dict[int, list] = {}
    for key, _, payload in sorted(
        _deserialise_rows(blocks.toArrow()), key=lambda row: row[:2]
    ):
        payloads.setdefault(key, []).append(payload)
    return payloads


def tree_reduce(
    blocks: DataFrame, n_parts: int, combine: Callable[[list], Any]
) -> dict[int, Any]:
    """Reduce each key's parts to one payload of bounded size and return it to the driver."""
    partial_results = collect(reduce_parts(blocks, n_parts, FAN_IN, combine))
    return {key: combine(payloads) for key, payloads in partial_results.items()}


def to_rows(
    blocks: DataFrame, schema: str, func: Callable[[int, Any], Iterable[np.ndarray]]
) -> DataFrame:
    """Convert blocks back to regular rows. ``func`` returns one array per column of ``schema``."""
    return to_rows_chunked(blocks, schema, lambda key, payload: [func(key, payload)])


def to_rows_chunked(
    blocks: DataFrame,
    schema: str,
    func: Callable[[int, Any], Iterable[Iterable[np.ndarray]]],
) -> DataFrame:
    """Like ``to_rows``, but ``func`` yields rows in chunks to avoid holding them all in memory."""
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, _, payload in _deserialise_rows(batch):
                yield from map(build_batch, func(key, payload))
        release_memory()

    return blocks.mapInArrow(process_partition, schema)


def make_batch_builder(schema: str) -> Callable[[Iterable[np.ndarray]], pa.RecordBatch]:
    """Return a function that builds an Arrow batch from one array per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda arrays: pa.record_batch(
        list(map(as_column, arrays)), arrow_schema.names
    ).cast(arrow_schema)


def as_column(array: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to an Arrow list array."""
    if array.ndim == 1:
        return pa.array(array)
    offsets = np.arange(len(array) + 1, dtype=np.int32) * array.shape[1]
    return pa.ListArray.from_arrays(offsets, array.ravel())


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of lists of length ``width`` to a NumPy matrix."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), width)


def iter_value_slices(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted vector with the slice it occupies."""
    values, starts = np.unique(sorted_values, return_index=True)
    for value, start, stop in zip(values, starts, [*starts[1:], len(sorted_values)]):
        yield int(value), slice(start, stop)
