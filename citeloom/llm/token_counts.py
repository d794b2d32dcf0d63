"""Update token counts incrementally after edits, without re-encoding whole documents.

Each document has a segment tree. A leaf covers a run of pre-tokens, and every node stores the
character and token counts of its subtree. The leaves affected by an edit are located by character
offset; only their text is re-encoded, and the new counts are propagated to their ancestors.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_sort, col, collect_set, struct

from citeloom.llm.batches import (
    lengths_to_offsets,
    select_id_and_text,
    is_utf8_char_start,
    slice_text_batches,
)
from citeloom.llm.encoding import SPLIT_CONTEXT, Encoder

EDITS_TYPE = "array<struct<start long, end long, replacement string>>"

_INDEX_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"
_NODE_DTYPE = np.dtype("<i4")
_SEGMENTS_PER_LEAF = 16
_MAX_SEGMENTS_PER_LEAF = 4 * _SEGMENTS_PER_LEAF


def build_index(documents: DataFrame, encoder: Encoder) -> DataFrame:
    """Return ``doc_id``, ``text``, the segment ``tree`` and ``n_tokens`` per row, without a shuffle.

    Null and empty texts have zero tokens, and long texts are not truncated. Rows are counted
    independently, regardless of id. An empty corpus returns no rows, and other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            trees = [
                SegmentTree.over(_split_into_leaves(sums))
                for sums in _iter_prefix_sums(encoder, batch["text"])
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": batch["text"]}
                | _serialise_trees(trees)
            )

    return select_id_and_text(documents).mapInArrow(index_partition, _INDEX_SCHEMA)


def with_edits(index: DataFrame, edits: DataFrame) -> DataFrame:
    """Aggregate rows of ``doc_id``, ``start``, ``end`` and ``replacement`` into an ``edits`` column.

    Edits are deduplicated, and edits to the same span are ordered by replacement. Edits with a null
    or unknown id are ignored; index rows that share an id each receive all edits for that id.
    """
    sorted_edits = array_sort(collect_set(struct("start", "end", "replacement")))
    edits_by_document = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return index.drop("edits").join(edits_by_document, "doc_id", "left")


def apply_edits(index: DataFrame, encoder: Encoder) -> DataFrame:
    """Apply the ``edits`` column and return the updated index, ready to be stored or edited again.

    An edit replaces the characters in ``[start, end)``, using zero-based offsets into the unedited
    text. Out-of-range offsets are clamped. If edits overlap, the later one starts where the earlier
    one ends; insertions at the same offset keep their order. An edit with a null offset is ignored,
    a null replacement deletes the span, and a null text is edited as an empty string.

    Adds three columns: ``n_tokens_before``, ``n_edits`` and ``n_encoded_chars``, the number of
    characters that had to be re-encoded.
    """

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield _apply_edits_to_batch(encoder, batch)

    input_df = index.select(
        "doc_id", "text", "tree", "n_tokens", col("edits").cast(EDITS_TYPE)
    )
    metrics_schema = "n_tokens_before long, n_edits long, n_encoded_chars long"
    return input_df.mapInArrow(edit_partition, f"{_INDEX_SCHEMA}, {metrics_schema}")


class Leaf(NamedTuple):
    number: int
    start: int
    end: int


class SegmentTree:
    """Array-backed tree of character and token counts; node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), _NODE_DTYPE))
        tree._assign(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, _NODE_DTYPE).reshape(-1, 2).copy())

    @property
    def n_tokens(self) -> int:
        return self.nodes.item(1, 1)

    def leaf_at(self, position: int) -> Leaf:
        """Return the leaf containing the character at ``position``, or the nearest if out of range."""
        position = max(0, min(position, self.nodes.item(1, 0) - 1))
        node, start, capacity = 1, 0, len(self.nodes) // 2
        while node < capacity:
            node *= 2
            if position >= start + (left_chars := self.nodes.item(node, 0)):
                node, start = node + 1, start + left_chars
        return Leaf(node - capacity, start, start + self.nodes.item(node, 0))

    def replace(self, start: int, count: int, leaves: np.ndarray) -> None:
        """Replace ``count`` leaves from index ``start`` with ``leaves``, growing the tree if needed."""
        if len(leaves) == count:
            self._assign(start, leaves)
            return
        old_leaves = self.nodes[len(self.nodes) // 2 :]
        spliced = np.concatenate(
            [old_leaves[:start], leaves, old_leaves[start + count :]]
        )
        self.nodes = self.over(spliced[spliced[:, 0] > 0]).nodes

    def _assign(self, start: int, leaves: np.ndarray) -> None:
        nodes = self.nodes
        low = len(nodes) // 2 + start
        high = low + len(leaves)
        nodes[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            nodes[low:high] = (
                nodes[2 * low : 2 * high : 2] + nodes[2 * low + 1 : 2 * high : 2]
            )


@dataclass
class _EditRegion:
    """A contiguous range of leaves and the edits within it."""

    first: Leaf
    last: Leaf
    edits: list[tuple[int, int, str]] = field(default_factory=list)


def _iter_prefix_sums(encoder: Encoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the cumulative character and token counts at each text's segment boundaries."""
    segments = encoder.segments(texts)
    char_offsets = lengths_to_offsets(is_utf8_char_start(segments.data))[
        segments.byte_bounds
    ]
    prefix_sums = np.column_stack([char_offsets, segments.id_bounds])
    return (
        prefix_sums[start : stop + 1]
        for start, stop in pairwise(segments.text_bounds.tolist())
    )


def _split_into_leaves(prefix_sums: np.ndarray, n_leaves: int = 0) -> np.ndarray:
    """Distribute segments evenly over ``n_leaves`` leaves, or more if they would reach the size limit."""
    n_segments = len(prefix_sums) - 1
    if n_segments >= n_leaves * _MAX_SEGMENTS_PER_LEAF:
        n_leaves = 1 + n_segments // _SEGMENTS_PER_LEAF
    bounds = prefix_sums[np.arange(n_leaves + 1) * n_segments // n_leaves]
    return bounds[1:] - bounds[:-1]


def _normalise_edits(
    edits: list[dict | None] | None, text_length: int
) -> list[tuple[int, int, str]]:
    """Return the valid edits sorted by offset, clamped to the text and trimmed to remove overlaps."""
    valid_edits = [
        edit
        for edit in edits or []
        if edit and None not in (edit["start"], edit["end"])
    ]
    normalised, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        normalised.append((start, end, edit["replacement"] or ""))
    return normalised


def _find_edit_regions(
    tree: SegmentTree, edits: list[tuple[int, int, str]]
) -> list[_EditRegion]:
    """Expand edits to leaf boundaries whose split context is unaffected, and merge overlapping regions."""
    regions: list[_EditRegion] = []
    for start, end, replacement in edits:
        first = tree.leaf_at(start - 1 - SPLIT_CONTEXT)
        last = tree.leaf_at(end - 1 + SPLIT_CONTEXT)
        if not regions or first.number > regions[-1].last.number:
            regions.append(_EditRegion(first, last))
        regions[-1].last = last
        regions[-1].edits.append((start, end, replacement))
    return regions


def _apply_text_edits(
    text: str, edits: list[tuple[int, int, str]], position: int, stop: int
) -> str:
    parts = []
    for start, end, replacement in edits:
        parts += [text[position:start], replacement]
        position = end
    return "".join([*parts, text[position:stop]])


def _apply_edits_to_batch(encoder: Encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
    trees = [SegmentTree.from_bytes(data) for data in batch["tree"].to_pylist()]
    texts = batch["text"].to_pylist()
    n_edits, n_encoded_chars = np.zeros((2, len(batch)), np.int64)
    dirty_regions, region_texts = [], []
    for row, raw_edits in enumerate(batch["edits"].to_pylist()):
        text = texts[row] or ""
        if edits := _normalise_edits(raw_edits, len(text)):
            texts[row], n_edits[row] = _apply_text_edits(
                text, edits, 0, len(text)
            ), len(edits)
        # Process right to left so that the offsets of the remaining regions stay valid.
        for region in reversed(_find_edit_regions(trees[row], edits)):
            dirty_regions.append((trees[row], region))
            region_texts.append(
                _apply_text_edits(
                    text, region.edits, region.first.start, region.last.end
                )
            )
            n_encoded_chars[row] += len(region_texts[-1])

    region_sums = _iter_prefix_sums(encoder, pa.array(region_texts, pa.large_string()))
    for (tree, region), prefix_sums in zip(dirty_regions, region_sums, strict=True):
        first = tree.leaf_at(region.first.start)
        last = tree.leaf_at(region.last.start)
        n_leaves = last.number - first.number + 1
        tree.replace(first.number, n_leaves, _split_into_leaves(prefix_sums, n_leaves))

    metrics = {
        "n_tokens_before": batch["n_tokens"],
        "n_edits": n_edits,
        "n_encoded_chars": n_encoded_chars,
    }
    document_columns = {
        "doc_id": batch["doc_id"],
        "text": pa.array(texts, batch["text"].type),
    }
    return pa.record_batch(document_columns | _serialise_trees(trees) | metrics)


def _serialise_trees(trees: list[SegmentTree]) -> dict[str, list]:
    return {
        "tree": [tree.nodes.tobytes() for tree in trees],
        "n_tokens": [tree.n_tokens for tree in trees],
    }
