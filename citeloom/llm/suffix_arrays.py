"""Find duplicate byte windows among a task's passages using suffix arrays.

Passages are split into shards that fit in the CPU cache. Each shard's distinct windows are sorted
using a suffix array and a longest common prefix (LCP) array. The shards are then merged by binary
search.
"""

from typing import NamedTuple

import numpy as np

from citeloom.llm.batches import lengths_to_offsets, split_ranges_by_size, concat_ranges

# Passage terminator. This byte never occurs in UTF-8, so no window can match across it.
SEPARATOR = 0xFF

_SHARD_BYTES = 250_000
# Long passages are split into chunks of this many windows to vectorise the LCP computation.
_COMPARE_CHUNK_SIZE = 32


class _SortedWindows(NamedTuple):
    distinct: np.ndarray  # unique windows in ascending order
    classes: np.ndarray  # index into ``distinct`` for each window, in text order


def window_classes(
    text: np.ndarray,
    counts: np.ndarray,
    window_size: int,
    shard_bytes: int = _SHARD_BYTES,
) -> np.ndarray:
    """Return a class id for each window; two windows share an id if and only if they are equal.

    ``text`` holds the concatenated passages, each with ``counts[i]`` windows and a separator.
    """
    offsets = lengths_to_offsets(counts + window_size)
    runs = [
        _sort_shard(
            text[offsets[start] : offsets[stop]], counts[start:stop], window_size
        )
        for start, stop in split_ranges_by_size(counts + window_size, shard_bytes)
    ]
    while len(runs) > 1:
        unpaired = runs[-1:] if len(runs) % 2 else []
        runs = [*map(_merge_sorted_windows, runs[::2], runs[1::2]), *unpaired]
    return runs[0].classes


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling (Larsson and Sadakane, 2007).

    The first pass sorts by as many symbols as fit in a 64-bit key. Each later pass doubles the
    prefix length and sorts only the suffixes that are still tied. A key packs a suffix's rank, the
    rank of the suffix ``prefix_length`` bytes ahead, and its position, so the text must be under
    2 MiB.
    """
    size = len(text)
    bits = size.bit_length()
    if 3 * bits > 63:
        raise ValueError(f"A shard of {size} bytes is too large for one suffix array.")
    slots = suffixes = np.arange(size)
    keys, prefix_length = _pack_prefixes(text, 63 - bits)
    suffix_array = np.empty(size, np.int64)
    rank_by_suffix = np.zeros(size + 1, np.int32)
    while len(slots):
        keys = np.sort(keys << bits | suffixes)
        suffixes = keys & ((1 << bits) - 1)
        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = (keys[1:] ^ keys[:-1]) >> bits != 0
        ranks = np.maximum.accumulate(slots * is_group_start[:-1]) + 1
        suffix_array[slots], rank_by_suffix[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << bits | rank_by_suffix.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def _pack_prefixes(text: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols packed into ``bits`` bits, and the prefix length."""
    codes = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(1, int(codes[-1]).bit_length())
    prefix_length = bits // symbol_bits
    symbols = np.pad(codes.take(text), (0, prefix_length))
    packed = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        packed <<= symbol_bits
        packed |= symbols[offset : offset + len(text)]
    return packed, prefix_length


def compute_lcp(
    text: np.ndarray,
    suffix_array: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
    limit: int,
) -> np.ndarray:
    """Compute each suffix's LCP length with its predecessor in sorted order, capped at ``limit``.

    The result is indexed by text position and covers ``counts[i]`` positions from each
    ``starts[i]``. The LCP drops by at most one from one position to the next (Kasai et al., 2001),
    so comparison resumes from there. All ranges advance in lockstep, eight bytes per comparison.
    """
    size = len(text)
    words = sliding_uint64_view(np.pad(text, (0, limit + 8)))
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lcp = np.zeros(size, np.int64)
    for step in range(counts.max(initial=0)):
        current = starts[counts > step] + step
        previous = predecessors[current]
        max_length = np.minimum(limit, size - np.maximum(current, previous))
        length = np.maximum(lcp[current - 1] - 1, 0) if step else np.zeros_like(current)
        active = np.flatnonzero(length < max_length)
        while len(active):
            offset = length[active]
            difference = (
                words[current[active] + offset] ^ words[previous[active] + offset]
            )
            length[active] += np.bitwise_count(~difference & (difference - 1)) // 8
            active = active[(difference == 0) & (length[active] < max_length[active])]
        lcp[current] = np.minimum(length, max_length)
    return lcp


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View ``data`` (at least eight bytes) as overlapping little-endian 64-bit words."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _sort_shard(
    text: np.ndarray, counts: np.ndarray, window_size: int
) -> _SortedWindows:
    starts = lengths_to_offsets(counts + window_size)[:-1]
    positions = concat_ranges(starts, counts)
    is_window_start = np.zeros(len(text), bool)
    is_window_start[positions] = True

    suffix_array = build_suffix_array(text)
    sorted_positions = suffix_array[is_window_start[suffix_array]]
    n_chunks = -(-counts // _COMPARE_CHUNK_SIZE)
    chunk_starts = concat_ranges(starts, n_chunks, _COMPARE_CHUNK_SIZE)
    chunk_sizes = np.minimum(
        np.repeat(starts + counts, n_chunks) - chunk_starts, _COMPARE_CHUNK_SIZE
    )
    is_new = (
        compute_lcp(text, suffix_array, chunk_starts, chunk_sizes, window_size)[
            sorted_positions
        ]
        < window_size
    )
    class_by_position = np.empty(len(text), np.int32)
    class_by_position[sorted_positions] = np.cumsum(is_new) - 1
    windows = np.ndarray(len(text) - window_size, f"S{window_size}", text, strides=(1,))
    return _SortedWindows(
        windows[sorted_positions[is_new]], class_by_position[positions]
    )


def _merge_sorted_windows(
    left: _SortedWindows, right: _SortedWindows
) -> _SortedWindows:
    insertion_points = np.searchsorted(left.distinct, right.distinct)
    is_new = left.distinct.take(insertion_points, mode="clip") != right.distinct
    right_indices = insertion_points + np.cumsum(is_new) - is_new
    from_left = np.ones(len(left.distinct) + is_new.sum(), bool)
    from_left[right_indices[is_new]] = False
    left_indices = np.flatnonzero(from_left)
    merged = np.empty(len(from_left), left.distinct.dtype)
    merged[left_indices], merged[right_indices] = left.distinct, right.distinct
    classes = np.concatenate([left_indices[left.classes], right_indices[right.classes]])
    return _SortedWindows(merged, classes)
