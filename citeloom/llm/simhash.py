"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Fingerprints are bucketed under a family of bit masks such that, for any ``radius`` differing bits,
at least one mask clears them all (Pagh, "Locality-sensitive Hashing without False Negatives",
2016). No pair within the Hamming radius is missed. Fingerprints are deduplicated first, and
oversized buckets are split with another covering family over the bits that their mask clears.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, explode, lit, size

from citeloom.llm.batches import select_id_and_text, slice_text_batches, to_utf8_list
from citeloom.llm.ngrams import iter_chunks
from citeloom.llm.rows import to_keyed_rows, row_key, anti_join_keys
from citeloom.operators.components import component_roots, local_component_roots
from citeloom.operators.joins import Lookup
from citeloom.storage import create_local_df, stage

_SEED = 42
_MAX_RADIUS = 4
_BUCKETS_PER_BATCH = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. Repeated shingles count each time.
    A text with too few words forms a single shingle, and one without words has fingerprint zero.
    """
    words, bit_counts, n_shingles = [], 0, 0
    for chunk in iter_chunks(text):
        words += chunk.lower().split()
        n_complete = max(len(words) - shingle_words + 1, 0)
        bit_counts += _count_set_bits(
            zip(*(words[offset:] for offset in range(shingle_words)))
        )
        words, n_shingles = words[n_complete:], n_shingles + n_complete
    if words and not n_shingles:
        bit_counts = _count_set_bits([words])
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def _count_set_bits(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    texts = map(b" ".join, shingles)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, texts, repeat(_SEED)), ">u8")
    return (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build a covering family of ``2 ** (radius + 1) - 1`` signed masks that extend ``base_mask``.

    Each bit outside ``base_mask`` is assigned a non-zero binary vector of length ``radius + 1``,
    and mask ``v`` sets the bits whose vector has an odd dot product with ``v``. Any ``radius``
    vectors are orthogonal to some non-zero ``v``, whose mask therefore clears their bits.
    """
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    unset_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    bit_values = [-(1 << 63) if bit == 63 else 1 << bit for bit in unset_bits]
    assignments = [
        (value, vectors[i % len(vectors)]) for i, value in enumerate(bit_values)
    ]
    return [
        base_mask
        | sum(value for value, vector in assignments if (vector & v).bit_count() % 2)
        for v in vectors
    ]


@dataclass(frozen=True)
class SimHash:
    """Groups documents into connected components of fingerprints within Hamming distance ``radius``.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts
    are not truncated. Rows with a null or duplicate id are grouped by their own text, and an empty
    corpus returns no rows.

    ``bucket_size`` is the maximum number of fingerprints compared pairwise in one bucket. It
    affects performance only, not the result.
    """

    shingle_words: int = 3
    radius: int = 2
    bucket_size: int = 256

    def __post_init__(self):
        if not 0 <= self.radius <= _MAX_RADIUS:
            raise ValueError(f"The radius must be between 0 and {_MAX_RADIUS}.")
        if self.shingle_words < 1 or self.bucket_size < 1 << self.radius:
            raise ValueError("A shingle needs a word, and a bucket 2 ** radius places.")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

        ``component_id`` is the smallest id in the group, and is null only if all of its ids are
        null. Other input columns are ignored.
        """
        fingerprints = self._fingerprints(documents)
        components = self._classes(fingerprints)
        component_ids = stage(
            components.groupBy("root").agg(F.min("key.doc_id").alias("component_id"))
        )
        labels = Lookup(component_ids, "root").join(components.drop("key")).drop("root")
        labelled = Lookup(stage(labels), "fingerprint").join(fingerprints)
        return labelled.select("key.doc_id", "fingerprint", "component_id")

    def drop_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest id, with all its columns.

        Near-duplicates are removed with an anti join. Only retained keys that occur more than once
        go through ``dropDuplicates``.
        """
        fingerprints = self._fingerprints(documents)
        representatives = (
            self._classes(fingerprints).groupBy("root").agg(F.min("key").alias("key"))
        )
        key_counts = (
            fingerprints.groupBy("key").count().join(representatives, "key", "left")
        )
        excluded_keys = stage(key_counts.filter("root IS NULL OR count > 1"))
        unique_rows = anti_join_keys(documents, excluded_keys.select("key"))
        repeated_keys = excluded_keys.dropna(subset="root")
        if repeated_keys.isEmpty():
            return unique_rows
        repeated_rows = Lookup(repeated_keys, "key").join(
            to_keyed_rows(documents), "left_semi"
        )
        return unique_rows.union(repeated_rows.dropDuplicates(["key"]).select("row.*"))

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges between distinct ``fingerprint`` values that connect each group.

        A bucket of ``n`` fingerprints yields fewer than ``n`` edges.
        """
        radius = self.radius

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _BUCKETS_PER_BATCH):
                    yield _link_within_buckets(
                        batch["members"].slice(start, _BUCKETS_PER_BATCH), radius
                    )

        buckets = (
            reduce(DataFrame.unionByName, self._bucket_entries(fingerprints))
            .groupBy("mask", "shown")
            .agg(collect_list("fingerprint").alias("members"))
        )
        candidate_buckets = buckets.select("members").filter(size("members") > 1)
        return candidate_buckets.mapInArrow(find_edges, "node long, root long")

    def _fingerprints(self, documents: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def compute_fingerprints(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_text_batches(batches):
                fingerprints = [
                    fingerprint(text, shingle_words)
                    for text in to_utf8_list(batch["text"])
                ]
                yield pa.record_batch(
                    {"key": batch["key"], "fingerprint": fingerprints}
                )

        texts = select_id_and_text(documents).select(row_key().alias("key"), "text")
        schema = texts.select("key", lit(None).cast("long").alias("fingerprint")).schema
        return stage(texts.mapInArrow(compute_fingerprints, schema))

    def _classes(self, fingerprints: DataFrame) -> DataFrame:
        """Return each distinct ``fingerprint`` with its minimum ``key`` and component ``root``."""
        distinct = stage(
            fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
        )
        roots = component_roots(self.links(distinct)).withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = distinct.join(roots, "fingerprint", "left")
        return with_roots.withColumn("root", coalesce("root", "fingerprint"))

    def _bucket_entries(self, fingerprints: DataFrame) -> Iterator[DataFrame]:
        """Yield ``(fingerprint, mask, shown)`` for size-bounded buckets, one DataFrame per depth.

        Each split masks out fewer than half as many bits as the last, and a bucket with ``h``
        masked-out bits holds at most ``2 ** h`` distinct fingerprints, so three or four depths
        always suffice.
        """
        entries = _mask_fingerprints(
            fingerprints, lit(np.array(covering_masks(self.radius), np.int64))
        )
        while True:
            bucket_sizes = entries.groupBy("mask", "shown").count()
            oversized = stage(
                bucket_sizes.filter(col("count") > self.bucket_size).drop("count")
            )
            masks = oversized.select("mask").distinct().collect()
            if not masks:
                yield entries
                return
            oversized_lookup = Lookup(oversized, "mask", "shown")
            yield oversized_lookup.join(entries, "left_anti")
            refined_masks = [
                (mask, covering_masks(self.radius, mask)) for (mask,) in masks
            ]
            families = create_local_df(
                fingerprints.sparkSession,
                refined_masks,
                "mask long, family array<long>",
            )
            entries_to_split = Lookup(families, "mask").join(
                oversized_lookup.join(entries, "left_semi")
            )
            entries = stage(
                _mask_fingerprints(entries_to_split, col("family")).distinct()
            )


def _mask_fingerprints(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("shown", col("fingerprint").bitwiseAND(col("mask")))


def _link_within_buckets(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket and return a spanning forest of matches."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    ends = np.repeat(np.cumsum(sizes), sizes)
    indices, pairs = np.arange(len(fingerprints)), []
    for offset in range(1, sizes.max()):
        indices = indices[indices + offset < ends[indices]]
        differing_bits = (fingerprints[indices] ^ fingerprints[indices + offset]).view(
            np.uint64
        )
        matches = indices[np.bitwise_count(differing_bits) <= radius]
        pairs.append(np.stack([fingerprints[matches], fingerprints[matches + offset]]))
    return local_component_roots(*map(pa.array, np.hstack(pairs)))
