"""Deterministic training samples with row and byte limits."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from citeloom.operators.joins import Lookup
from citeloom.storage import stage

# Oversample in the first pass so that enough rows remain despite sampling variance.
_OVERSAMPLING_FACTOR = 1.5


def bounded_sample(
    df: DataFrame, by: list[str], max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct rows from each ``by`` group, up to ``max_rows`` and ``max_bytes``.

    The added ``lot`` column is a hash of the row's values, so the sample does not depend on the
    storage layout. Each group is counted first and downsampled during the scan, so few rows are
    shuffled regardless of its size. Texts are never truncated: one that exceeds the remaining byte
    budget is skipped, and later ones may still be selected.
    """

    def take_within_limits(group: pa.Table) -> pa.Table:
        group = group.sort_by("lot")
        indices = []
        remaining_bytes = max_bytes
        for i, n_bytes in enumerate(group["n_bytes"].to_pylist()):
            if n_bytes <= remaining_bytes and len(indices) < max_rows:
                indices.append(i)
                remaining_bytes -= n_bytes
        return group.take(indices)

    text_bytes = octet_length("text")
    uniform_hash = shiftrightunsigned("lot", 1) / 2.0**63
    hashed = df.filter(text_bytes <= max_bytes).withColumns(
        {"lot": xxhash64(*df.columns), "group": xxhash64(lit(0), *by)}
    )
    group_counts = stage(
        hashed.groupBy("group").agg(approx_count_distinct("lot").alias("n"))
    )
    if by:
        with_counts = Lookup(group_counts, "group").join(hashed)
    else:
        with_counts = hashed.withColumn("n", group_counts.select("n").scalar())
    candidates = stage(
        with_counts.filter(
            uniform_hash * col("n") <= _OVERSAMPLING_FACTOR * max_rows
        ).distinct()
    )
    candidate_sizes = candidates.select("group", "lot", text_bytes.alias("n_bytes"))
    selected = candidate_sizes.groupBy("group").applyInArrow(
        take_within_limits, candidate_sizes.schema.toNullable()
    )
    return candidates.join(selected, ["group", "lot"], "left_semi").select(
        *df.columns, "lot"
    )
