"""Helpers for applying Python functions to corpus texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from citeloom.memory import release_memory

SLICE_BYTES = 2 << 20


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that operators expect."""
    return documents_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices of at most ``max_bytes`` plus one text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(sizes, max_bytes):
            yield batch.slice(start, stop - start)
    release_memory()


def split_ranges_by_size(
    sizes: np.ndarray, bucket_size: int
) -> Iterator[tuple[int, int]]:
    """Return index ranges of items whose start offsets share a bucket of ``bucket_size`` units."""
    bucket_ids = lengths_to_offsets(sizes)[:-1] // bucket_size
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(sizes)]
    )


def map_texts(
    documents_df: DataFrame,
    map_fn: Callable[[list[bytes]], Sequence[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to batches of UTF-8 texts, returning ``doc_id`` and the ``schema`` columns."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = pa.array(map_fn(to_utf8_list(batch["text"])), row_type)
            yield pa.RecordBatch.from_struct_array(results).add_column(
                0, "doc_id", batch["doc_id"]
            )

    return select_id_and_text(documents_df).mapInArrow(
        map_partition, f"doc_id long, {schema}"
    )


def filter_texts(
    documents_df: DataFrame, predicate: Callable[[list[bytes]], Sequence[bool]]
) -> DataFrame:
    """Keep rows whose UTF-8 text satisfies ``predicate``, with all columns and without a shuffle."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield batch.filter(
                pa.array(predicate(to_utf8_list(batch["text"])), pa.bool_())
            )

    return documents_df.mapInArrow(filter_partition, documents_df.schema)


def to_utf8_list(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as a zero-copy binary array split at ``offsets``; inverts ``to_utf8_buffer``."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def is_utf8_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a character."""
    return data & 0xC0 != 0x80


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` values that begin at ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )
