"""Pure-Python reference implementation of n-gram feature hashing over a whole sequence."""

from collections import Counter


def reference_bucket_counts(
    symbols: list[int], orders: tuple[int, ...], bits: int
) -> Counter:
    counts = Counter()
    for order in orders:
        for ngram, count in Counter(
            zip(*(symbols[offset:] for offset in range(order)))
        ).items():
            hash_value = order << 32
            for symbol in ngram:
                hash_value = (hash_value ^ symbol) * 0x9E3779B97F4A7C15 % 2**64
            counts[hash_value >> 64 - bits] += count
    return counts
