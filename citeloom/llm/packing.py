"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024) treats pieces
of equal length as interchangeable. It can therefore run on counts per length, tracking runs of
equally filled sequences instead of individual ones, so the plan stays small regardless of the
number of pieces. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from citeloom.limits import get_shuffle_partitions
from citeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    select_id_and_text,
    concat_ranges,
    slice_text_batches,
)
from citeloom.llm.encoding import Encoder
from citeloom.storage import create_local_df, stage

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """Slots for the pieces of one length with ranks in ``[first_rank, stop_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    documents: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Return the ``split_into_pieces`` columns plus each piece's ``sequence_id`` and ``offset``."""
    return assign_sequences(
        split_into_pieces(documents, encoder, capacity, eos_id), capacity
    )


def split_into_pieces(
    documents: DataFrame, encoder: Encoder, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenise each text, append ``eos_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids``. Only a document's first piece can be under ``capacity``.

    A null or empty text produces one piece containing only ``eos_id``. Every row produces pieces,
    regardless of its id. Empty input produces no rows, and other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            token_ids, doc_offsets = encoder.encode(batch["text"], eos_id)
            n_full, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
            doc_indices = np.repeat(np.arange(len(batch)), n_full + 1)
            piece_indices = concat_ranges(np.zeros_like(n_full), n_full + 1)
            lengths = np.where(
                piece_indices == 0, remainders[doc_indices] + 1, capacity
            )
            piece_offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return select_id_and_text(documents).mapInArrow(split_batches, _PIECE_SCHEMA)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Duplicate rows each
    get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced; all other
    columns are preserved.
    """
    spark = pieces.sparkSession
    # Salt the ranking window to avoid skew, since most pieces may have the same length.
    salt = pmod(
        xxhash64("doc_id", "piece", spark_partition_id()), get_shuffle_partitions(spark)
    )
    row_struct = struct("*").alias("row")
    salted = stage(
        pieces.drop("sequence_id", "offset").select(
            "length", salt.alias("lane"), row_struct
        )
    )

    histogram = salted.groupBy("length").count().take(capacity + 1)
    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    plan = create_local_df(spark, plan_slots(dict(histogram), capacity), schema)

    cumulative_window = Window.partitionBy("length").orderBy("lane")
    salt_counts = salted.groupBy("length", "lane").count()
    salt_counts = salt_counts.withColumn(
        "before", F.sum("count").over(cumulative_window) - col("count")
    )
    rank_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(
        salt_counts.hint("shuffle_hash"), ["length", "lane"]
    ).withColumn("rank", col("before") + row_number().over(rank_window) - 1)
    in_slot_range = "first_rank <= rank AND rank < stop_rank"
    assigned = ranked.join(broadcast(plan), "length").filter(in_slot_range)
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Run best-fit decreasing bin packing for ``histogram[length]`` pieces of each length.

    Each length adds at most two runs of sequences, and a run holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the bound on plan size depends only on ``capacity``.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every length must be between 1 and {capacity}.")
    plan, n_sequences = [], 0
    runs: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, run size), ascending
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while n_remaining := n_pieces - rank:
            if (best_fit_index := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                run_size = -(-n_remaining // (capacity // length))
                n_sequences += run_size
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(run_size, n_remaining // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_filled * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, n_filled))
            if n_filled < run_size:
                insort(
                    runs, (free_space, first_sequence + n_filled, run_size - n_filled)
                )
    return plan


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids``, ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return grouped.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
