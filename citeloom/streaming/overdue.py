"""Match announced files with landed files to report delays and raise alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    length,
    lit,
    unix_micros,
    when,
)

from citeloom.concurrency import run_concurrently
from citeloom.operators import links
from citeloom.operators.joins import filter_by_keys
from citeloom.sources.numbered_log import NumberedLog
from citeloom.storage import stage
from citeloom.streaming.job import StreamJob
from citeloom.streaming.state import UpsertTable, SnapshotTable

OVERDUE_THRESHOLD_SECONDS = 60

_ANNOUNCEMENT_SCHEMA = "file_name string, announced_at timestamp"


class OverdueFilesJob(StreamJob):
    """Report how long each announced file took to land, and which files are overdue.

    Consumes two streams: link messages, and ``(file_name, landed_at, content)`` rows. A file's
    deadline is measured from its earliest announcement. Empty downloads do not count as landed.

    This is a time-bounded stream-stream outer join. Spark's built-in join would drop rows behind
    the watermark, and the watermark would stall exactly when downloads stop. The job therefore
    tracks its own ``clock``, the maximum event time across both streams. ``waiting`` holds only
    files still within their deadline; once the clock passes it, the file is appended to
    ``alerts``, which downstream jobs can consume. Late data, however late, is looked up in the
    stored report and updates it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_seconds: int = OVERDUE_THRESHOLD_SECONDS,
    ):
        super().__init__(spark, folder)
        self.allowed_us = allowed_seconds * 1_000_000
        schema = f"{_ANNOUNCEMENT_SCHEMA}, landed_at timestamp, alerted boolean"
        self.files = UpsertTable(
            spark, f"{folder}/report", schema, "file_name", _aggregate_earliest_times
        )
        self.alerts = NumberedLog(
            spark, f"{folder}/alerts", _ANNOUNCEMENT_SCHEMA, key=["file_name"]
        )
        self.clock = SnapshotTable(spark, f"{folder}/clock", "now_us long")
        # Written last, so it also serves as the commit marker for each micro-batch.
        self.waiting = SnapshotTable(spark, f"{folder}/waiting", _ANNOUNCEMENT_SCHEMA)

    def prepare(self, messages_df: DataFrame, files_df: DataFrame) -> DataFrame:
        """Union both streams. Invalid rows get a null ``file_name`` and only advance the clock."""
        announcements_df = links.decode_messages(messages_df).select(
            when(col("reason").isNull(), col("file_name")).alias("file_name"),
            col("sent_at").alias("announced_at"),
        )
        valid_file_name = when(length("content") > 0, col("file_name"))
        landed_df = files_df.select(valid_file_name.alias("file_name"), "landed_at")
        return announcements_df.unionByName(landed_df, allowMissingColumns=True)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        if self.waiting.has_applied(batch_id):
            return
        events_df = stage(rows)
        valid_df = events_df.dropna(subset="file_name")
        pending_df = valid_df.unionByName(self.waiting.read(), allowMissingColumns=True)
        existing_df = filter_by_keys(self.files.read(), valid_df, "file_name")
        now_us, files_df = run_concurrently(
            self.spark,
            lambda: self._advance_clock(events_df, batch_id),
            lambda: stage(
                _aggregate_earliest_times(
                    existing_df.unionByName(pending_df, allowMissingColumns=True)
                )
            ),
        )
        is_waiting = expr(
            "announced_at IS NOT NULL AND landed_at IS NULL AND NOT alerted"
        )
        has_expired = unix_micros("announced_at") + self.allowed_us < lit(now_us)
        if not (overdue_df := files_df.filter(is_waiting & has_expired)).isEmpty():
            self.alerts.append(overdue_df, batch_id)
        is_alerted = col("alerted") | (is_waiting & has_expired)
        self.files.merge(files_df.withColumn("alerted", is_alerted), batch_id)
        self.waiting.replace(files_df.filter(is_waiting & ~has_expired), batch_id)

    def report(self) -> DataFrame:
        """Return the current status of each announced file.

        The status is ``on_time``, ``late``, ``overdue`` or ``waiting``.
        """
        return self._report(when(col("alerted"), "overdue").otherwise("waiting"))

    def final_report(self) -> DataFrame:
        """Return the end-of-stream report, in which files that never landed are ``missing``."""
        return self._report(lit("missing"))

    def _advance_clock(self, events_df: DataFrame, batch_id: int) -> int | None:
        if not self.clock.has_applied(batch_id):
            event_times_df = events_df.select(
                unix_micros(coalesce("announced_at", "landed_at"))
            )
            max_time_df = (
                self.clock.read()
                .union(event_times_df)
                .agg(F.max("now_us").alias("now_us"))
            )
            self.clock.replace(max_time_df, batch_id)
        return self.clock.read().first().now_us

    def _report(self, not_landed_status: Column) -> DataFrame:
        delay_us = unix_micros("landed_at") - unix_micros("announced_at")
        status = when(delay_us <= self.allowed_us, "on_time").when(
            delay_us.isNotNull(), "late"
        )
        return (
            self.files.read()
            .dropna(subset="announced_at")
            .select(
                "file_name",
                "announced_at",
                "landed_at",
                delay_us.alias("delay_us"),
                status.otherwise(not_landed_status).alias("status"),
            )
        )


def _aggregate_earliest_times(rows: DataFrame) -> DataFrame:
    """Return each file's earliest timestamps and whether it has triggered an alert.

    The result is unaffected by row order or duplicates.
    """
    return rows.groupBy("file_name").agg(
        F.min("announced_at").alias("announced_at"),
        F.min("landed_at").alias("landed_at"),
        (count_if("alerted") > 0).alias("alerted"),
    )
