"""Exact substring deduplication across documents, using suffix arrays.

A byte is removed if it lies in a window of ``window`` bytes that also occurs in a document with a
smaller ``doc_id`` (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).
Searching every shard's suffix array from every other would be quadratic, so text is first
partitioned in a way that co-locates equal windows:

1. The corpus is stored in blocks. A window's *anchor* (minimizer) is the minimum hash of its
   24-byte substrings, so equal windows have equal anchors. Consecutive windows with the same anchor
   form a *passage*.
2. Anchors are counted over the whole corpus. A passage whose anchor occurs once cannot be a
   duplicate and is not shuffled.
3. Passages whose anchor recurs in their own block are deduplicated locally with ``suffix_arrays``.
   Among equal windows, only the first in the earliest document remains unresolved.
4. Unresolved windows are shuffled to buckets by anchor. If the anchor is a hot key, they are
   partitioned by window hash instead, to avoid skew.
5. Each bucket also finds equal windows with ``suffix_arrays``, and sends *verdicts* that tell the
   source blocks what to remove.

With very many blocks, counts and passages are routed through intermediate *relays*, which
pre-aggregate the counts and deduplicate the passages. This bounds task size even for a passage that
occurs in every block.

Hashes only determine where a window is compared; removal is based on exact byte comparison.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, monotonically_increasing_id
from pyspark.sql.types import StructType

from citeloom.limits import get_shuffle_partitions
from citeloom.llm import parcels
from citeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    split_ranges_by_size,
    select_id_and_text,
    concat_ranges,
    release_memory,
    is_utf8_char_start,
    slice_text_batches,
    to_utf8_buffer,
)
from citeloom.llm.parcels import Route
from citeloom.llm.suffix_arrays import SEPARATOR, window_classes, sliding_uint64_view
from citeloom.storage import checkpoint

_REPORT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"

_PARTIAL_COUNT_DTYPE = np.dtype([("counter", "<i4"), ("tag", "<u4"), ("count", "<u4")])
_FREQUENCY_DTYPE = np.dtype([("level", "u1")])
# A run of duplicate windows or, if distance > 0, a back-reference to the result that many bytes back.
_VERDICT_DTYPE = np.dtype([("start", "<i4"), ("count", "<i4"), ("distance", "<i4")])
_SHARED, _COMMON = 1, 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_SORT = 1 << 19
# Duplicates tie in a suffix sort over their whole merged length, so merged passages are kept short.
_JOINED_BYTES = 256
_BLOCKS_PER_COUNTER = 4
_BUCKETS_PER_BLOCK = 2


@dataclass(frozen=True)
class RepeatSearch:
    """Finds passages duplicated across documents. Only ``window`` affects the result.

    Texts are compared as UTF-8 bytes, with null treated as empty. Windows never cross document
    boundaries and are matched against the original input, so a repeat within one document is kept
    unless it also occurs in an earlier document. Rows with the same id do not affect each other,
    and rows with a null id are excluded from matching. Very long texts are searched in full. An
    empty corpus returns no rows.

    ``block_bytes`` is the amount of text a task holds in memory at once. An anchor shared by more
    than ``common_above`` passages is treated as a hot key. ``fan_out`` is the maximum number of
    groups that one group sends counts or passages to; by default, a relay stage is added at 2 GiB
    of text and another at 2 TiB.
    """

    window: int = 50
    block_bytes: int = 4 << 20
    common_above: int = 4096
    fan_out: int = 1024

    def __post_init__(self):
        if self.window < 16:
            raise ValueError("A window must have at least 16 bytes.")
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")

    def report(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes.

        Ranges are maximal, sorted and end-exclusive. Other input columns are ignored.
        """
        return self._finish(
            select_id_and_text(documents), _build_block_report, _REPORT_SCHEMA
        )

    def drop_repeats(self, documents: DataFrame) -> DataFrame:
        """Remove duplicate passages from ``text``, leaving other columns unchanged.

        Removed ranges are expanded to UTF-8 character boundaries. Documents whose text is removed
        entirely are dropped, while those that were already null or empty are kept as is.
        """
        return self._finish(documents, _deduplicate_block, documents.schema)

    def _finish(
        self,
        documents: DataFrame,
        apply_spans: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        def apply_verdicts(block: pa.Table, verdicts: pa.Table) -> pa.Table:
            release_memory()
            starts, stops = _find_repeated_windows(
                parcels.unpack_messages(verdicts, _VERDICT_DTYPE)[1]
            )
            return apply_spans(_load_block(block), starts, stops + self.window - 1)

        blocks_df = _store_blocks(documents, self.block_bytes)
        n_blocks = (
            1 + (blocks_df.agg(F.sum("n_bytes")).first()[0] or 0) // self.block_bytes
        )
        steps = _Steps(
            self.window,
            self.common_above,
            to_counters=Route.to(1 + n_blocks // _BLOCKS_PER_COUNTER, self.fan_out),
            to_buckets=Route.to(_BUCKETS_PER_BLOCK * n_blocks, self.fan_out),
        )
        grouped_blocks = _repartition_and_group(blocks_df, "block")

        levels = _compute_anchor_levels(
            steps, blocks_df.mapInArrow(steps.tally_anchors, parcels.SCHEMA)
        )
        passages = _cogroup_with_responses(grouped_blocks, levels, steps.deal_passages)
        for hop in range(1, steps.to_buckets.n_hops + 1):
            passages = _apply_to_messages(
                _repartition_and_group(passages), partial(steps.search_passages, hop)
            )
        verdicts = passages.withColumn("recipient", bitwise_not("recipient"))
        return _cogroup_with_responses(grouped_blocks, verdicts, apply_verdicts, schema)


def _repartition_and_group(rows: DataFrame, key: str = "recipient") -> GroupedData:
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), key).groupBy(key)


def _apply_to_messages(
    groups: GroupedData, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return groups.applyInArrow(lambda messages: func(messages), parcels.SCHEMA)


def _cogroup_with_responses(
    groups: GroupedData,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str = parcels.SCHEMA,
) -> DataFrame:
    return groups.cogroup(_repartition_and_group(responses)).applyInArrow(
        lambda left, right: func(left, right), schema
    )


def _compute_anchor_levels(
    steps: "_Steps", partial_counts: DataFrame, hop: int = 1
) -> DataFrame:
    """Tree-aggregate anchor counts and return their frequency levels along the reverse route."""
    grouped = _repartition_and_group(partial_counts)
    if hop == steps.to_counters.n_hops:
        return _apply_to_messages(grouped, steps.count_anchors)
    merged_counts = _apply_to_messages(grouped, partial(steps.add_tallies, hop))
    return _cogroup_with_responses(
        grouped,
        _compute_anchor_levels(steps, merged_counts, hop + 1),
        steps.pass_levels_back,
    )


def _store_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Checkpoint compressed blocks of whole rows, giving every byte a stable block id and offset."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for batch in slice_text_batches(batches, block_bytes):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            n_bytes = pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
            yield pa.record_batch(
                {"n_bytes": [n_bytes], "rows": [sink.getvalue().to_pybytes()]}
            )

    blocks = documents.mapInArrow(serialize_blocks, "n_bytes long, rows binary")
    return checkpoint(blocks.withColumn("block", monotonically_increasing_id()))


def _load_block(block: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(
        block["rows"][0].as_py(), options=options
    ).read_next_batch()


@dataclass(frozen=True)
class _Steps:
    """Executor-side steps of the duplicate search, in execution order."""

    window: int
    common_above: int
    to_counters: Route
    to_buckets: Route

    @property
    def anchor_bytes(self) -> int:
        return min(24, self.window // 16 * 8)

    @property
    def passage_windows(self) -> int:
        """The maximum number of windows that can contain one occurrence of an anchor."""
        return self.window - self.anchor_bytes + 1

    @property
    def passage(self) -> np.dtype:
        text_field = ("text", "u1", (self.window + self.passage_windows,))
        source_fields = [("doc_id", "<i8"), ("block", "<i8"), ("start", "<i4")]
        return np.dtype(
            [text_field, *source_fields, ("count", "<i4"), ("bucket", "<i4")]
        )

    def tally_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send each block's partial anchor counts to the counters, keyed by a 32-bit tag.

        Tag collisions overestimate an anchor's frequency, which only affects performance.
        """
        for block in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            anchors, counts = np.unique(
                self._cut(_load_block(block))[0], return_counts=True
            )
            counters = self.to_counters.destinations(anchors)
            partial_counts = np.rec.fromarrays(
                [counters, anchors.astype(np.uint32), counts], _PARTIAL_COUNT_DTYPE
            )
            block_id = block["block"][0].as_py()
            next_hops = self.to_counters.stops(0, _hash_block_id(block_id), counters)
            yield from parcels.pack_messages(
                block_id, next_hops, partial_counts
            ).to_batches()

    def add_tallies(self, hop: int, messages: pa.Table) -> pa.Table:
        """Merge the partial counts at a relay and forward one count per anchor."""
        relay_id = messages["recipient"][0].as_py()
        merged_counts = self._summed(messages)[2]
        return parcels.pack_messages(
            relay_id,
            self.to_counters.stops(hop, relay_id, merged_counts["counter"]),
            merged_counts,
        )

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        """Reply to each partial count with its anchor's frequency level: unique, shared or hot."""
        senders, inverse, merged_counts = self._summed(messages)
        totals = merged_counts["count"][inverse]
        levels = np.select([totals > self.common_above, totals > 1], [_COMMON, _SHARED])
        return parcels.pack_messages(
            messages["recipient"][0].as_py(), senders, levels.astype(_FREQUENCY_DTYPE)
        )

    def pass_levels_back(self, messages: pa.Table, responses: pa.Table) -> pa.Table:
        """At a relay, reply to each partial count with the level returned for its merged count."""
        senders, inverse, _ = self._summed(messages)
        return parcels.pack_messages(
            messages["recipient"][0].as_py(),
            senders,
            _levels_in_request_order(responses)[inverse],
        )

    def deal_passages(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Resolve duplicates within a block and route the remaining candidates to their buckets."""
        block_id = block["block"][0].as_py()
        rows = _load_block(block)
        data, _ = to_utf8_buffer(rows["text"])
        data = np.pad(data, (0, self.passage.itemsize))
        anchors, *locations = self._cut(rows)
        _, inverse, local_counts = np.unique(
            anchors, return_inverse=True, return_counts=True
        )
        levels = _levels_in_request_order(responses)["level"][inverse]
        needs_local_dedup = (local_counts[inverse] > 1) | (levels == _COMMON)

        def route_passages(hashes, doc_ids, starts, counts) -> pa.Table:
            texts = self._texts(data, starts, counts)
            buckets = self.to_buckets.destinations(hashes)
            fields = [
                texts,
                doc_ids,
                np.full(len(starts), block_id),
                starts,
                counts,
                buckets,
            ]
            return self._forward(
                0, _hash_block_id(block_id), np.rec.fromarrays(fields, self.passage)
            )

        def iter_selected_chunks(
            mask: np.ndarray, *columns: np.ndarray
        ) -> Iterator[list]:
            indices = np.flatnonzero(mask)
            for start, stop in split_ranges_by_size(
                columns[-1][indices], _WINDOWS_PER_SORT
            ):
                yield [column[indices[start:stop]] for column in columns]

        outgoing = [
            route_passages(*chunk)
            for chunk in iter_selected_chunks(
                (levels == _SHARED) & ~needs_local_dedup, anchors, *locations
            )
        ]
        for chunk in iter_selected_chunks(
            needs_local_dedup, levels == _COMMON, anchors, *locations
        ):
            verdicts, unresolved = self._search_block(data, *chunk)
            outgoing.append(
                parcels.pack_messages(
                    block_id, np.full(len(verdicts), ~block_id), verdicts
                )
            )
            outgoing.append(route_passages(*unresolved))
        return pa.concat_tables(
            outgoing
            or [route_passages(*(column[:0] for column in (anchors, *locations)))]
        )

    def search_passages(self, hop: int, messages: pa.Table) -> pa.Table:
        """Report to each block which of its windows also occur in a document with a smaller id.

        Verdicts are addressed to ``~block`` and pass through later hops unchanged. A relay also
        forwards the passages that are still unresolved.
        """
        recipient = messages["recipient"][0].as_py()
        if recipient < 0:
            return messages
        passages = parcels.unpack_messages(messages, self.passage)[1]
        counts = passages["count"]
        texts = passages["text"]
        text = texts[np.arange(texts.shape[1]) < (counts + self.window)[:, None]]
        classes = window_classes(text, counts, self.window)
        doc_ids = passages["doc_id"].repeat(counts)

        is_duplicate = np.arange(self.passage_windows) < counts[:, None]
        is_duplicate[is_duplicate] = _min_by_group(classes, doc_ids)[classes] < doc_ids
        passage_idx, edges = np.nonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        )
        passage_idx = passage_idx[::2]
        run_starts = edges[::2]
        run_stops = edges[1::2]
        fields = [
            passages["start"][passage_idx] + run_starts,
            run_stops - run_starts,
            np.zeros_like(run_starts),
        ]
        outgoing = [
            parcels.pack_messages(
                recipient,
                ~passages["block"][passage_idx],
                np.rec.fromarrays(fields, _VERDICT_DTYPE),
            )
        ]
        if hop < self.to_buckets.n_hops:
            outgoing.append(
                self._forward(
                    hop, recipient, passages[is_duplicate.sum(axis=1) < counts]
                )
            )
        return pa.concat_tables(outgoing)

    def _search_block(
        self, data: np.ndarray, *passages: np.ndarray
    ) -> tuple[np.ndarray, tuple]:
        """Return local verdicts, plus the unresolved passages and their partitioning hashes."""
        is_hot, anchors, doc_ids, starts, counts = passages
        passage_idx = np.arange(len(counts)).repeat(counts)
        positions = concat_ranges(starts, counts)
        classes = self._classes_in_block(data, starts, counts)
        is_unresolved, verdicts = _settle(classes, doc_ids[passage_idx], positions)

        # Trim each passage to its unresolved span; split hot-key passages into single windows.
        passage_idx = passage_idx[is_unresolved]
        positions = positions[is_unresolved]
        is_start = (np.diff(passage_idx, prepend=-1) > 0) | is_hot[passage_idx]
        passage_idx, starts = passage_idx[is_start], positions[is_start]
        counts = positions[np.roll(is_start, -1)] - starts + 1
        words = sliding_uint64_view(data)
        offsets = [*range(0, self.window - 8, 8), self.window - 8]
        window_hashes = _hash_columns([words[starts + offset] for offset in offsets])
        hashes = np.where(is_hot[passage_idx], window_hashes, anchors[passage_idx])
        return verdicts, (hashes, doc_ids[passage_idx], starts, counts)

    def _classes_in_block(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ):
        """Compute ``window_classes``, merging adjacent passages to avoid sorting bytes twice."""
        is_adjacent = (np.diff(starts) == counts[:-1]) & (
            np.diff(starts // _JOINED_BYTES) == 0
        )
        run_starts = np.flatnonzero(np.append(True, ~is_adjacent))
        counts = np.add.reduceat(counts, run_starts)
        text = data[concat_ranges(starts[run_starts], counts + self.window)]
        text[np.cumsum(counts + self.window) - 1] = SEPARATOR
        return window_classes(text, counts, self.window)

    def _summed(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum partial counts; return their senders, inverse indices and sums sorted by counter."""
        senders, partial_counts = parcels.unpack_messages(
            messages, _PARTIAL_COUNT_DTYPE
        )
        keys = partial_counts["counter"].astype(np.int64) << 32 | partial_counts["tag"]
        keys, inverse = np.unique(keys, return_inverse=True)
        # Cap just above the hot-key threshold: higher counts add no information and could overflow.
        totals = np.minimum(
            np.bincount(inverse, partial_counts["count"]), self.common_above + 1
        )
        return (
            senders,
            inverse,
            np.rec.fromarrays(
                [keys >> 32, keys & 0xFFFFFFFF, totals], _PARTIAL_COUNT_DTYPE
            ),
        )

    def _forward(self, hop: int, origin: int, passages: np.ndarray) -> pa.Table:
        next_hops = self.to_buckets.stops(hop, origin, passages["bucket"])
        return parcels.pack_messages(origin, next_hops, passages)

    def _cut(self, rows: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return the anchor, ``doc_id``, byte offset and window count of each passage in a block."""
        data, offsets = to_utf8_buffer(rows["text"])
        change_points, anchors = self._anchor_changes(data)
        has_id = rows["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        window_ends = np.where(has_id, offsets[1:] - self.window + 1, 0)
        edges = np.sort(np.concatenate([change_points, offsets]), kind="stable")
        row_idx = np.searchsorted(offsets[:-1], edges[:-1], side="right") - 1
        ends = np.minimum(edges[1:], window_ends[row_idx])
        # Periodic text has long runs with one anchor, so split runs at the maximum passage length.
        n_passages = -(-np.maximum(ends - edges[:-1], 0) // self.passage_windows)
        starts = concat_ranges(edges[:-1], n_passages, self.passage_windows)
        return (
            anchors[np.searchsorted(change_points, starts, side="right") - 1],
            np.repeat(rows["doc_id"].fill_null(0).to_numpy()[row_idx], n_passages),
            starts,
            np.minimum(np.repeat(ends, n_passages) - starts, self.passage_windows),
        )

    def _anchor_changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes, and the anchor at each."""
        positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        prev_hash = None
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_BATCH):
            chunk = data[start : start + _WINDOWS_PER_BATCH + self.window - 1]
            words, n = (
                sliding_uint64_view(chunk).copy(),
                len(chunk) - self.anchor_bytes + 1,
            )
            min_hashes = _hash_columns(
                [
                    words[offset : offset + n]
                    for offset in range(0, self.anchor_bytes, 8)
                ]
            )
            width = 1
            while step := min(width, self.passage_windows - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            change_points = np.flatnonzero(
                np.append(min_hashes[0] != prev_hash, min_hashes[1:] != min_hashes[:-1])
            )
            positions.append(start + change_points)
            anchors.append(min_hashes[change_points])
            prev_hash = min_hashes[-1]
        # Minimum hashes are biased towards small values, so rehash them for a uniform distribution.
        return np.concatenate(positions), _hash_columns([np.concatenate(anchors)])

    def _texts(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        width = self.window + self.passage_windows
        text = sliding_window_view(data, width)[starts]
        text[np.arange(width) >= (counts + self.window - 1)[:, None]] = SEPARATOR
        return text


def _hash_columns(columns: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes ^= column
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _hash_block_id(block: int) -> int:
    """Hash a block id, since raw ids form short, evenly spaced runs that would skew relay load."""
    return int(_hash_columns([np.array([block], np.uint64)] * 2)[0] >> 32)


def _levels_in_request_order(responses: pa.Table) -> np.ndarray:
    """Unpack frequency levels in the order in which the partial counts were sent."""
    return parcels.unpack_messages(responses.sort_by("sender"), _FREQUENCY_DTYPE)[1]


def _min_by_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, np.ascontiguousarray(values))
    return minimums


def _settle(classes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray) -> tuple:
    """Flag each class's first window in its earliest document, and build verdicts for the rest."""
    earliest = np.flatnonzero(_min_by_group(classes, doc_ids)[classes] == doc_ids)
    earliest = np.sort(classes[earliest].astype(np.int64) << 32 | earliest) & 0xFFFFFFFF
    is_unresolved = np.zeros(len(classes), bool)
    distances = np.zeros_like(positions)
    is_unresolved[earliest] = np.diff(classes[earliest], prepend=-1) > 0
    distances[earliest] = np.diff(positions[earliest], prepend=0)

    positions = positions[~is_unresolved]
    distances = distances[~is_unresolved]
    continues_run = (np.diff(positions, prepend=-2) == 1) & (
        np.diff(distances, prepend=0) == 0
    )
    run_starts = np.flatnonzero(~continues_run)
    fields = [
        positions[run_starts],
        np.diff(run_starts, append=len(positions)),
        distances[run_starts],
    ]
    return is_unresolved, np.rec.fromarrays(fields, _VERDICT_DTYPE)


def _find_repeated_windows(verdicts: np.ndarray) -> np.ndarray:
    """Return the start and stop positions of each run of duplicate windows in a block."""
    direct = verdicts[verdicts["distance"] == 0]
    back_refs = verdicts[verdicts["distance"] > 0]
    deltas = np.zeros(
        (verdicts["start"] + verdicts["count"]).max(initial=0) + 1, np.int8
    )
    np.add.at(deltas, direct["start"], np.int8(1))
    np.subtract.at(deltas, direct["start"] + direct["count"], np.int8(1))
    is_duplicate = np.cumsum(deltas, dtype=np.int8) > 0
    for start, count, distance in back_refs[np.argsort(back_refs["start"])].tolist():
        pattern = is_duplicate[start - distance :][: min(count, distance)]
        is_duplicate[start : start + count] = np.tile(pattern, -(-count // distance))[
            :count
        ]
    return np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T


def _remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the merged spans and the remaining bytes for each text in a block."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts = starts[is_break[:-1]]
    row_idx = row_idx[is_break[:-1]]
    ends = ends[is_break[1:]]

    span_offsets = np.searchsorted(starts, offsets)
    relative_spans = [starts - offsets[row_idx], ends - offsets[row_idx]]
    removed = pa.ListArray.from_arrays(
        span_offsets.astype(np.int32),
        pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
    )
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    return removed, to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )


def _build_block_report(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    data, offsets = to_utf8_buffer(rows["text"])
    removed_spans, kept_bytes = _remove_spans(data, offsets, starts, ends)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "removed": removed_spans,
            "kept": kept_bytes,
        }
    )


def _deduplicate_block(
    rows: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    texts = rows["text"]
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.append(is_utf8_char_start(data), True)
    is_boundary[offsets] = True
    while not (is_boundary[starts].all() and is_boundary[ends].all()):
        starts = starts - ~is_boundary[starts]
        ends = ends + ~is_boundary[ends]
    removed_spans, kept_bytes = _remove_spans(data, offsets, starts, ends)

    is_unchanged = pc.equal(removed_spans.value_lengths(), 0)
    deduplicated = pc.if_else(
        is_unchanged, texts, kept_bytes.view(pa.string()).cast(texts.type)
    )
    text_idx = rows.schema.get_field_index("text")
    result = pa.table(rows).set_column(
        text_idx, rows.schema.field(text_idx), deduplicated
    )
    return result.filter(
        pc.or_(is_unchanged, pc.greater(pc.binary_length(kept_bytes), 0))
    )
