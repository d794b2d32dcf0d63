"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from citeloom.storage import glob_paths, scratch_scope

# Maps ``file_name`` rows to ``(file_name, landed_at, content)`` for the files that have landed.
FileSource = Callable[[DataFrame], DataFrame]


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint, state and outputs under one folder.

    After a failure, Spark replays the last micro-batch with the same batch ID and rows. Every
    ``apply`` implementation must be idempotent, even after a partial write, so that the job can
    resume without losing or duplicating data.
    """

    interval_seconds = 10

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the transformations that run in the streaming plan, before ``apply``.

        Jobs with multiple input streams receive them all here and combine them into one.
        """
        return stream_df

    @abstractmethod
    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Update the stored outputs with one micro-batch of prepared rows."""

    def start(
        self, *streams: DataFrame, interval_seconds: int | None = None
    ) -> list[StreamingQuery]:
        """Process ``streams`` at a fixed trigger interval until the returned queries are stopped."""
        return [self._start(self._writer(*streams), interval_seconds)]

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then return."""
        # With a Python data source, a run either replays the uncommitted batch or processes a new
        # one, so recovering from a failure takes two runs.
        for _ in range(2 if self._was_cut_off() else 1):
            self._writer(*streams).trigger(availableNow=True).start().awaitTermination()

    def _was_cut_off(self) -> bool:
        def get_latest_batch_id(log_name: str) -> int:
            paths = glob_paths(
                self.spark, f"{self.folder}/checkpoint/{log_name}/[0-9]*"
            )
            return max((int(path.rpartition("/")[2]) for path in paths), default=-1)

        return get_latest_batch_id("offsets") > get_latest_batch_id("commits")

    def _start(
        self, writer: DataStreamWriter, interval_seconds: int | None
    ) -> StreamingQuery:
        seconds = (
            self.interval_seconds if interval_seconds is None else interval_seconds
        )
        return writer.trigger(processingTime=f"{seconds} seconds").start()

    def _writer(self, *streams: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        writer = self.prepare(*streams).writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")
