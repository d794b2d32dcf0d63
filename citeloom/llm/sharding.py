"""Contiguous, size-balanced sharding using prefix sums of bytes. Runs entirely in the JVM.

The corpus is range-partitioned and sorted by ``doc_id`` once. Partition totals give each
partition's byte offset, and a running sum within it gives each document's offset. The total byte
range is split into equal intervals, and each document goes to the shard containing its midpoint.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from citeloom.storage import create_local_df, stage

_ADDED_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    row_bytes: int = 16,
    text_bytes: str = "octet_length(text)",
    text_hash: str = "xxhash64(text)",
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot`` (zero-based row number within the shard).

    A document's size is the UTF-8 length of its text plus ``row_bytes``; null and empty texts have
    length zero. Shards are ordered by ``doc_id``, and each differs from the mean size by at most
    the largest document. Texts are never split, so a very long one can leave a shard empty.

    Every row gets a unique slot. Null ids sort first, and rows sharing an id are ordered
    deterministically. Identical texts are not co-located, since a large group of duplicates would
    skew the shards. An empty corpus returns no rows. Input columns are preserved, except that any
    named ``size``, ``shard`` or ``slot`` are replaced.

    Only a text's length and hash are used. To assign shards without shuffling the texts, precompute
    both and pass their column names as ``text_bytes`` and ``text_hash``.
    """
    if n_shards < 1 or row_bytes < 1:
        raise ValueError(
            "There must be a shard, and a row must count for at least one byte."
        )
    size = coalesce(expr(text_bytes), lit(0)).cast("long") + row_bytes
    partitioned = _range_partition_and_sort(
        documents.drop(*_ADDED_COLUMNS), size, expr(text_hash)
    )
    shard_intervals = broadcast(
        _map_ranges_to_shards(partitioned.drop("row"), n_shards)
    )
    assigned = partitioned.join(shard_intervals, "range").filter(
        "serial BETWEEN first_serial AND last_serial"
    )
    return assigned.selectExpr(
        "row.*", "size", "shard", "first_slot + serial - first_serial AS slot"
    )


def write_shards(
    documents: DataFrame, path: str, n_shards: int, row_bytes: int = 16
) -> None:
    """Write Parquet files to ``path/shard=N`` with no extra shuffle. ``path`` must not exist."""
    assign_shards(documents, n_shards, row_bytes).write.partitionBy("shard").parquet(
        path
    )


def _range_partition_and_sort(
    documents: DataFrame, size: Column, text_hash: Column
) -> DataFrame:
    """Return each ``row`` with its ``size``, partition id (``range``) and sequential ``serial``."""
    # The input partition id is the final tiebreaker, so even identical rows spread across ranges.
    sort_keys = ["doc_id", "text_hash", "origin"]
    rows = documents.select(
        struct("*").alias("row"),
        size.alias("size"),
        "doc_id",
        text_hash.alias("text_hash"),
        spark_partition_id().alias("origin"),
    )
    sorted_rows = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    position_cols = {
        "range": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    return stage(sorted_rows.withColumns(position_cols).drop(*sort_keys))


def _map_ranges_to_shards(sizes: DataFrame, n_shards: int) -> DataFrame:
    """Return the ``serial`` interval per range and shard, in fewer than ranges + shards rows."""
    offsets, total_bytes = [], 0
    for range_id, size in sorted(sizes.groupBy("range").sum("size").collect()):
        offsets.append((range_id, total_bytes))
        total_bytes += size
    offsets_df = create_local_df(sizes.sparkSession, offsets, "range int, base long")

    running_window = (
        Window.partitionBy("range")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    doubled_midpoint = 2 * (col("base") + F.sum("size").over(running_window)) - col(
        "size"
    )
    scaled = doubled_midpoint.cast("decimal(20)") * n_shards
    shard = call_function("div", scaled, lit(2 * max(total_bytes, 1))).cast("int")
    shard_intervals = (
        sizes.join(broadcast(offsets_df), "range")
        .withColumn("shard", shard)
        .groupBy("range", "shard")
        .agg(
            F.min("serial").alias("first_serial"), F.max("serial").alias("last_serial")
        )
    )
    n_rows = col("last_serial") - col("first_serial") + 1
    n_preceding_rows = (
        F.sum(n_rows).over(Window.partitionBy("shard").orderBy("range")) - n_rows
    )
    return shard_intervals.withColumn("first_slot", n_preceding_rows)
