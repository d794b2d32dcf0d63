"""Per-term weights sharded in the shared scratch folder, so tasks read only the shards they use."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from citeloom.operators import blocks
from citeloom.storage import stage_partitioned_for_arrow

TERMS_PER_SHARD = 16_384


@dataclass(frozen=True)
class WeightFiles:
    """Stored weight ``tables``, given as ``(uri, width)`` pairs and concatenated column-wise.

    Each table has one block row per shard of consecutive term ids. A missing shard is read as
    zeros. ``bounds`` holds the matrix's term id boundaries for each fit.
    """

    bounds: np.ndarray
    tables: tuple[tuple[str, int], ...]

    @classmethod
    def write(cls, shards: DataFrame, bounds: np.ndarray, width: int) -> "WeightFiles":
        return cls(bounds, ((stage_partitioned_for_arrow(shards, "key"), width),))

    @property
    def width(self) -> int:
        return sum(width for _, width in self.tables)

    @property
    def n_shards(self) -> int:
        return -(-int(self.bounds[-1]) // TERMS_PER_SHARD)

    def ids(self, shard: int) -> np.ndarray:
        first_id = shard * TERMS_PER_SHARD
        return np.arange(first_id, min(first_id + TERMS_PER_SHARD, self.bounds[-1]))

    def read(self, key: int, n_rows: int) -> np.ndarray:
        return np.hstack(
            [_read_shard(uri, key, (n_rows, width)) for uri, width in self.tables]
        )

    def shard(self, shard: int) -> np.ndarray:
        return self.read(shard, len(self.ids(shard)))

    def by_fit(self, shard: int) -> Iterator[tuple[int, np.ndarray]]:
        """Iterate over ``(fit, rows)`` for each fit that has terms in the shard."""
        rows = self.shard(shard)
        fits = np.searchsorted(self.bounds, self.ids(shard), "right") - 1
        return (
            (fit, rows[row_slice]) for fit, row_slice in blocks.iter_value_slices(fits)
        )

    def take(self, ascending_ids: np.ndarray) -> np.ndarray:
        """Return the rows for the given term ids, loading only one shard at a time."""
        rows = np.empty((len(ascending_ids), self.width))
        for shard, row_slice in blocks.iter_value_slices(
            ascending_ids // TERMS_PER_SHARD
        ):
            rows[row_slice] = self.shard(shard)[
                ascending_ids[row_slice] % TERMS_PER_SHARD
            ]
        return rows


def _read_shard(uri: str, key: int, shape: tuple[int, int]) -> np.ndarray:
    file_system, root = FileSystem.from_uri(uri)
    for file in file_system.get_file_info(
        FileSelector(f"{root}/key={key}", allow_not_found=True)
    ):
        if file.extension == "parquet":
            with file_system.open_input_file(file.path) as source:
                table = pq.ParquetFile(source).read(use_threads=False)
            (values,) = blocks.parts(table.append_column("key", [[key]])).values()
            return values
    return np.zeros(shape)
