"""Parquet-backed state tables for idempotent writes from ``foreachBatch``.

In paths, columns and method names, ``delivery`` refers to the micro-batch ID.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from citeloom import storage
from citeloom.operators.joins import Lookup

_COMMIT_MARKER_PREFIX = "_delivery-"
_COMPACTION_RATIO = 4


@dataclass(frozen=True)
class _StateTable:
    spark: SparkSession
    folder: str
    schema: str

    def _conform(self, df: DataFrame, *extra_cols) -> DataFrame:
        fields = StructType.fromDDL(self.schema)
        return df.select(*(col(f.name).cast(f.dataType) for f in fields), *extra_cols)


class MicroBatchLog(_StateTable):
    """An append-only table with one partition per micro-batch, overwritten on replay.

    Reads scan every partition, so jobs that query their own history should use a ``TieredLog``.
    """

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch to its partition and read it back."""
        return storage.save_table(
            self._conform(df), f"{self.folder}/delivery={batch_id}"
        )

    def read(self) -> DataFrame:
        df = storage.read_or_empty(
            self.spark, self.folder, f"{self.schema}, delivery long"
        )
        return df.drop("delivery")


@dataclass(frozen=True)
class TieredLog(_StateTable):
    """An append-only table with LSM-style compaction that keeps key lookups cheap as it grows.

    Data is stored as runs sorted by ``key``, one per set bit in the append count. Each append
    compacts the lower tiers into the next one, like a carry in a binary counter. A row is
    therefore rewritten O(log n) times, and a filter on the key skips most of each run.
    """

    key: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        seq_num = self._appends_before(batch_id) + 1
        tier = (seq_num & -seq_num).bit_length() - 1
        merged_df = self._conform(df).union(self._tiers(range(tier)))
        partitioned_df = merged_df.repartitionByRange(self.key) if tier else merged_df
        storage.save_table(
            partitioned_df.sortWithinPartitions(self.key), f"{self.folder}/tier-{tier}"
        )
        storage.touch(
            self.spark,
            f"{self.folder}/tier-{tier}/{_COMMIT_MARKER_PREFIX}{batch_id}-{seq_num}",
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read all rows, or only those from batch IDs lower than ``before``.

        ``before`` must be the latest batch ID or a newer one.
        """
        return self._tiers(self._live_tiers(before))

    def has_applied(self, batch_id: int) -> bool:
        """Return whether this micro-batch, or a later one, has been appended."""
        return self._appends_before(math.inf) > self._appends_before(batch_id)

    def stored_bytes(self) -> int:
        tier_paths = (
            f"{self.folder}/tier-{tier}" for tier in self._live_tiers(math.inf)
        )
        return sum(storage.stored_bytes(self.spark, path) for path in tier_paths)

    def _live_tiers(self, before: float) -> list[int]:
        num_appends = self._appends_before(before)
        return [
            tier for tier in range(num_appends.bit_length()) if num_appends >> tier & 1
        ]

    def _appends_before(self, batch_id: float) -> int:
        marker_paths = storage.glob_paths(
            self.spark, f"{self.folder}/tier-*/{_COMMIT_MARKER_PREFIX}*"
        )
        commits = (
            map(int, path.rpartition(_COMMIT_MARKER_PREFIX)[2].split("-"))
            for path in marker_paths
        )
        return max(
            (seq_num for committed_id, seq_num in commits if committed_id < batch_id),
            default=0,
        )

    def _tiers(self, tiers: Sequence[int]) -> DataFrame:
        if not tiers:
            return storage.create_local_df(self.spark, [], self.schema)
        tier_paths = (f"{self.folder}/tier-{tier}" for tier in tiers)
        return self.spark.read.schema(self.schema).parquet(*tier_paths)


class TimePartitionedLog(_StateTable):
    """An append-only table partitioned by event-time window.

    Late data only requires reprocessing the affected window.
    """

    def append(self, df: DataFrame, batch_id: int) -> list[int]:
        """Write rows partitioned by ``batch_ms`` and return the affected windows, sorted."""
        output_df = self._conform(df, "batch_ms", lit(batch_id).alias("delivery"))
        storage.overwrite_partitions(output_df, self.folder, "batch_ms", "delivery")
        return sorted(
            window_ms for (window_ms,) in df.select("batch_ms").distinct().collect()
        )

    def spans(self) -> list[int]:
        """Return all windows in ascending order. Requires listing the whole log."""
        paths = storage.glob_paths(self.spark, f"{self.folder}/batch_ms=*")
        return sorted(int(path.rpartition("=")[2]) for path in paths)

    def read(self, windows: Sequence[int]) -> DataFrame:
        """Read the given windows across all micro-batches, without listing other partitions."""
        reader = self.spark.read.schema(f"{self.schema}, batch_ms long, delivery long")
        paths = (f"{self.folder}/batch_ms={window_ms}" for window_ms in windows)
        return reader.option("basePath", self.folder).parquet(*paths).drop("delivery")


class SnapshotTable(_StateTable):
    """A table that is fully overwritten by each micro-batch.

    Writes alternate between two folders, and a commit marker records the batch ID once a write
    completes. The last committed snapshot therefore survives a failed write, and storage does not
    grow with the number of batches.
    """

    def last_delivery(self) -> int:
        """Return the batch ID of the current snapshot, or -1 if there is none."""
        return self._latest()[0]

    def has_applied(self, batch_id: int) -> bool:
        return self.last_delivery() >= batch_id

    def stored_bytes(self) -> int:
        _, slot = self._latest()
        return storage.stored_bytes(self.spark, f"{self.folder}/{slot}") if slot else 0

    def read(self) -> DataFrame:
        _, slot = self._latest()
        if not slot:
            return storage.create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{slot}")

    def replace(self, df: DataFrame, batch_id: int) -> None:
        inactive_path = f"{self.folder}/{'b' if self._latest()[1] == 'a' else 'a'}"
        storage.save_table(self._conform(df), inactive_path)
        storage.touch(self.spark, f"{inactive_path}/{_COMMIT_MARKER_PREFIX}{batch_id}")

    def _latest(self) -> tuple[int, str]:
        marker_paths = storage.glob_paths(
            self.spark, f"{self.folder}/[ab]/{_COMMIT_MARKER_PREFIX}*"
        )
        slot_markers = (path.rsplit("/", 2)[1:] for path in marker_paths)
        commits = [
            (int(marker.removeprefix(_COMMIT_MARKER_PREFIX)), slot)
            for slot, marker in slot_markers
        ]
        return max(commits, default=(-1, ""))


@dataclass(frozen=True)
class UpsertTable(_StateTable):
    """A merge-on-read table with one row per ``key``, into which micro-batches are upserted.

    ``combine`` reduces the existing and new rows for each key to one row. To avoid a full rewrite
    per micro-batch, changes are appended to a change log and merged with the base table on read.
    The log is compacted into the base table only once it exceeds a quarter of the base table's
    size, so the amortized cost of a merge is proportional to the batch size.
    """

    key: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        change_log = self._recent()
        return (
            self._overlaid(change_log.read())
            if change_log.stored_bytes()
            else self._base.read()
        )

    def has_applied(self, batch_id: int) -> bool:
        return self._base.has_applied(batch_id) or self._recent().has_applied(batch_id)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        if self._base.has_applied(batch_id):
            return
        combined_df = self.combine(self._conform(changes_df))
        if self._base.last_delivery() < 0:
            self._base.replace(combined_df, batch_id)
            return
        change_log = self._recent()
        change_log.append(storage.stage(combined_df), batch_id)
        if change_log.stored_bytes() * _COMPACTION_RATIO > self._base.stored_bytes():
            self._base.replace(self.read(), batch_id)

    @property
    def _base(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.folder}/base", self.schema)

    def _recent(self) -> TieredLog:
        folder = f"{self.folder}/changes-after-{self._base.last_delivery()}"
        return TieredLog(self.spark, folder, self.schema, self.key)

    def _overlaid(self, changes_df: DataFrame) -> DataFrame:
        """Return the base table merged with ``changes_df``.

        Only rows with changed keys are shuffled, provided those keys can be broadcast.
        """
        changed_keys = Lookup(changes_df.select(self.key), self.key)
        base_df = self._base.read()
        merged_df = self.combine(
            changed_keys.join(base_df, "left_semi").unionByName(changes_df)
        )
        return self._conform(
            changed_keys.join(base_df, "left_anti").unionByName(merged_df)
        )
