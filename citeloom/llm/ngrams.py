"""Word tokenisation and n-gram hashing for a single text, processed in chunks to limit memory."""

import codecs
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import xxhash

# Affects only the memory used for long texts, never the results.
CHUNK_BYTES = 1 << 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE = re.compile(rb"\s")

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATOR = re.compile(b"[%s]" % re.escape(_SEPARATORS))
_NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def normalise_ascii(text: bytes) -> bytes:
    """Lower-case A-Z and replace non-alphanumeric ASCII characters with spaces."""
    return text.translate(_NORMALISATION_TABLE)


def plain_words(text: bytes) -> list[bytes]:
    """Tokenise into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    return normalise_ascii(text).split()


def iter_chunks(text: bytes, delimiter: re.Pattern = _WHITESPACE) -> Iterator[bytes]:
    """Yield one or more chunks of a text, each but the last ending with a ``delimiter`` match."""
    start = 0
    while match := delimiter.search(text, start + CHUNK_BYTES):
        yield text[start : (start := match.end())]
    yield text[start:]


def iter_plain_word_chunks(text: bytes) -> Iterator[list[bytes]]:
    """Yield a text's ``plain_words`` as one or more lists, one per chunk."""
    return map(plain_words, iter_chunks(text, _SEPARATOR))


def iter_decoded_chunks(text: bytes) -> Iterator[str]:
    """Decode a UTF-8 text into one or more chunks, split on character boundaries."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for start in range(0, max(len(text), 1), CHUNK_BYTES):
        yield decoder.decode(
            text[start : start + CHUNK_BYTES], start + CHUNK_BYTES >= len(text)
        )


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def ngram_hashes(symbols: np.ndarray, order: int) -> np.ndarray:
    """Return a 64-bit hash of each window of ``order`` symbols. The high bits are the best mixed."""
    n_ngrams = max(len(symbols) - order + 1, 0)
    hashes = symbols[:n_ngrams] ^ np.uint64(order << 32)
    hashes *= _HASH_MULTIPLIER
    for offset in range(1, order):
        hashes ^= symbols[offset : offset + n_ngrams]
        hashes *= _HASH_MULTIPLIER
    return hashes


def iter_ngram_hashes(
    chunks: Iterable[np.ndarray], orders: Sequence[int]
) -> Iterator[np.ndarray]:
    """For each chunk of a symbol sequence, yield the hashes of the n-grams that end in it."""
    overlap = np.empty(0, np.uint64)
    for chunk in chunks:
        symbols = np.concatenate([overlap, chunk]) if len(overlap) else chunk
        hashes_by_order = [
            ngram_hashes(symbols[max(len(overlap) - n + 1, 0) :], n) for n in orders
        ]
        yield np.concatenate(hashes_by_order)
        overlap = symbols[-max(orders) :]


def occupied_buckets(
    chunks: Iterable[np.ndarray], orders: Sequence[int], bits: int
) -> np.ndarray:
    """Return the buckets of ``bucket_counts``, possibly unordered and duplicated to avoid a sort."""
    chunk_hashes = iter_ngram_hashes(chunks, orders)
    chunk_buckets = (
        np.right_shift(hashes, 64 - bits, out=hashes) for hashes in chunk_hashes
    )
    return reduce(np.union1d, chunk_buckets).view(np.int64)


def bucket_counts(
    chunks: Iterable[np.ndarray], orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash n-grams of the given orders into ``2 ** bits`` buckets; return buckets and counts."""
    partial_counts = (
        _count_by_bucket(hashes, bits) for hashes in iter_ngram_hashes(chunks, orders)
    )
    buckets, counts = next(partial_counts)
    for chunk_buckets, chunk_counts in partial_counts:
        buckets, inverse = np.unique(
            np.concatenate([buckets, chunk_buckets]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts])).astype(
            np.int64
        )
    return buckets, counts


def _count_by_bucket(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Count hashes per bucket, modifying ``hashes`` in place.

    Avoids ``np.unique``, whose overhead on a single text exceeds the cost of the sort itself.
    """
    hashes >>= np.uint64(64 - bits)
    buckets = hashes.astype(np.int32)
    buckets.sort()
    is_boundary = np.ones(len(buckets) + 1, bool)
    np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
    (boundaries,) = is_boundary.nonzero()
    return buckets.take(boundaries[:-1]), boundaries[1:] - boundaries[:-1]
