"""Encode texts to token ids, with a segment cache that avoids tokenizing every word.

A BPE tokenizer first splits a text into pre-tokens and encodes each independently. Texts are
therefore split into segments at guaranteed pre-token boundaries, and segments that a worker has
already seen are read from its cache. The ids are identical to those of the unsplit text.
"""

import os
import string
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from citeloom.llm.batches import to_binary_array, to_utf8_buffer

# Every ``ids`` column holds packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Characters of context needed on each side to decide whether to split before a character.
SPLIT_CONTEXT = 1

_SEGMENTS_PER_BATCH = 4_096
_MAX_CACHED_SEGMENTS = 650_000
_MAX_CACHED_SEGMENT_BYTES = 32

_SPACE = 1
_VISIBLE = 2
_LETTER = 4
_PUNCTUATION = 8
# UTF-8 lead bytes of multi-byte characters, excluding those that can start a whitespace character.
_NON_WHITESPACE_LEAD_BYTES = bytes(set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3})
_PROBE_TEXT = (
    "It's  a test,\n\nof cuts: 12 3456!?\r\n\tÉté.\nsay(it) e.g. x-y   中文 ' s "
)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer definition. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class EncodedSegments:
    """Segmented and encoded texts. Each ``*_bounds`` array holds start offsets, then the total."""

    data: np.ndarray
    ids: np.ndarray
    byte_bounds: np.ndarray  # start offset of each segment in ``data``
    id_bounds: np.ndarray  # start offset of each segment in ``ids``
    text_bounds: np.ndarray  # index of each text's first segment


class Encoder:
    """A ``tokenizers`` definition, loaded on the driver and broadcast to the executors.

    Special token insertion, padding and truncation are disabled. If splitting a probe text changes
    its token ids, the encoder falls back to encoding every text without splitting.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self.n_ids = 1 + max(tokenizer.get_vocab().values())
        self._kinds = _classify_bytes(tokenizer)
        # Workers reuse their copy of a broadcast value, so state added to it persists across tasks.
        self._worker = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def segments(self, texts: pa.Array) -> EncodedSegments:
        """Split texts into segments and encode them, treating null as empty."""
        worker_state = self._worker.value
        if "tokenizer" not in worker_state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state.update(
                tokenizer=Tokenizer.from_str(worker_state["definition"]), known={}
            )
        return _split_and_encode(
            worker_state["tokenizer"], self._kinds, worker_state["known"], texts
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        encoded = self.segments(texts)
        offsets = encoded.id_bounds[encoded.text_bounds]
        return np.insert(encoded.ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )


def _classify_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the character class flags of each byte value, or all zeros if splitting is unsafe."""
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[list(string.whitespace.encode())] = _SPACE
    byte_classes[[*string.digits.encode(), *_NON_WHITESPACE_LEAD_BYTES]] = _VISIBLE
    byte_classes[list(string.ascii_letters.encode())] = _VISIBLE | _LETTER
    byte_classes[list(string.punctuation.encode())] = _VISIBLE | _PUNCTUATION
    # Added tokens are matched before pre-tokenization, so never split inside or just before one.
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        if token.lstrip or token.rstrip or (byte_classes[token_bytes] & _SPACE).any():
            return np.zeros_like(byte_classes)
        byte_classes[token_bytes] &= ~np.uint8(_PUNCTUATION)
        byte_classes[token_bytes[0]] &= ~np.uint8(_VISIBLE)
    expected_ids = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    segmented_ids = _split_and_encode(
        tokenizer, byte_classes, {}, pa.array([_PROBE_TEXT])
    ).ids.tolist()
    return (
        byte_classes if segmented_ids == expected_ids else np.zeros_like(byte_classes)
    )


def _split_and_encode(
    tokenizer: Tokenizer,
    byte_classes: np.ndarray,
    cache: dict[bytes, bytes],
    texts: pa.Array,
) -> EncodedSegments:
    """Split texts into segments and encode each distinct segment once.

    Splits fall before the last whitespace character of a run, and between a letter and punctuation.
    """
    data, text_offsets = to_utf8_buffer(texts)
    flags = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (current_flags & _SPACE != 0) & (next_flags & _VISIBLE != 0)
    is_boundary[text_offsets - 1] = (
        False  # The byte after a text's last byte belongs to another text.
    )
    is_boundary[1:-1] |= (current_flags & _LETTER != 0) & (
        next_flags & _PUNCTUATION != 0
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()
    distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
    encoded = pa.array(
        _encode_with_cache(tokenizer, cache, distinct_segments), pa.binary()
    )
    ids, id_offsets = to_utf8_buffer(encoded.take(segments.indices))
    return EncodedSegments(
        data,
        ids.view(ID_TYPE),
        boundaries,
        id_offsets // ID_TYPE.itemsize,
        np.searchsorted(boundaries, text_offsets),
    )


def _encode_with_cache(
    tokenizer: Tokenizer, cache: dict[bytes, bytes], segments: list[bytes]
) -> list[bytes]:
    encoded = list(map(cache.get, segments))
    miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
    if len(cache) > _MAX_CACHED_SEGMENTS:
        # Frequent segments tend to be cached first, so evict the newest half.
        for _ in range(len(cache) // 2):
            cache.popitem()
    for indices in batched(miss_indices, _SEGMENTS_PER_BATCH):
        texts = [segments[index].decode(errors="replace") for index in indices]
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for index, encoding in zip(indices, encodings, strict=True):
            encoded[index] = np.array(encoding.ids, ID_TYPE).tobytes()
            if len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES:
                cache[segments[index]] = encoded[index]
    return encoded
