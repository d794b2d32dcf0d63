"""Row indexing and top-k selection without a single-partition sort."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from citeloom.storage import stage


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Add a consecutive zero-based index ordered by ``order_by``, which must have no ties.

    Rows are range-partitioned, sorted in parallel and staged. Each partition is then offset by the
    number of preceding rows, so only one row per partition is collected to the driver.
    """
    sorted_df = stage(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_seq": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_seq"), count("*")).collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    rows_before = 0
    for partition_id, min_seq, n_rows in sorted(partition_stats):
        offsets[partition_id] = rows_before - min_seq
        rows_before += n_rows
    offset = lit(np.array(offsets, dtype=np.int64))[col("_range")]
    return sorted_df.select(*df.columns, (col("_seq") + offset).alias(index_col))


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their one-based rank in ``place``.

    For ``k`` below ``spark.sql.optimizer.windowGroupLimitThreshold``, every task limits each group
    to ``k`` rows before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def rounded_score_desc(score_col: str) -> Column:
    """Sort descending on a score rounded to six decimals, so summation order cannot break ties."""
    return F.round(score_col, 6).desc()
