"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of word shingles, ordered by ascending corpus
frequency. A text span that contains enough of them must contain one of the first few, the *prefix*
(Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008), so only those are
joined with the corpus. A candidate match is kept only if the window fits within the document, and
is then verified word by word.

The corpus is scanned twice and never shuffled: a size-bounded Bloom filter discards nearly all of
its shingles before they are emitted as rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc_nulls_first,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from citeloom.llm.batches import (
    split_ranges_by_size,
    select_id_and_text,
    slice_text_batches,
    to_utf8_list,
)
from citeloom.llm.ngrams import (
    iter_ngram_hashes,
    ngram_hashes,
    iter_plain_word_chunks,
    plain_words,
    word_hashes,
)
from citeloom.llm.rows import row_key, anti_join_keys
from citeloom.operators.joins import Lookup
from citeloom.storage import stage

_WINDOW_SCHEMA = "words array<binary>, shingles array<long>"
_CANDIDATE_SCHEMA = "n_words long, shingle long, position long, context_start long, context array<binary>"
_ROWS_PER_BATCH = 1 << 13
_SHINGLES_PER_BATCH = 1 << 19


class _ShingleBloomFilter:
    """A Bloom filter capped at 32 MiB. Saturation adds false positives, never false negatives."""

    _MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
    _BITS_PER_MEMBER = 512
    _MAX_ADDRESS_BITS = 28

    def __init__(self, shingles_df: DataFrame):
        target_bits = (shingles_df.count() + 1) * self._BITS_PER_MEMBER
        self._address_bits = min(target_bits.bit_length(), self._MAX_ADDRESS_BITS)
        nonzero_words = (
            shingles_df.select("shingle")
            .mapInArrow(self._marks, "word int, bits long")
            .groupBy("word")
            .agg(bit_or("bits").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(1 << self._address_bits - 6, np.int64)
        bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = shingles_df.sparkSession.sparkContext.broadcast(bitset)

    def passing(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles that may be in the filter."""
        indices = np.arange(len(shingles))
        for multiplier in self._MULTIPLIERS:
            if len(indices):
                word_indices, masks = self._probe(shingles[indices], multiplier)
                indices = indices[self._words.value[word_indices] & masks != 0]
        return indices

    def _probe(
        self, shingles: np.ndarray, multiplier: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = shingles.view(np.uint64) * np.uint64(multiplier)
        bit_indices = (hashes >> (64 - self._address_bits)).view(np.int64)
        return bit_indices >> 6, 1 << (bit_indices & 63)

    def _marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for multiplier in self._MULTIPLIERS:
                word_indices, masks = self._probe(
                    batch["shingle"].to_numpy(), multiplier
                )
                yield pa.record_batch(
                    {"word": word_indices.astype(np.int32), "bits": masks}
                )


@dataclass(frozen=True)
class Decontamination:
    """Match a corpus against a benchmark of any size with ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It matches
    a text span of the same length when at least the fraction ``containment`` of its shingles appear
    at the same positions; 1.0 requires identical words.

    Null and empty texts have no words, in either table. Long texts are searched in full, one chunk
    at a time. Duplicate items count once, and an item with a null id still matches but is omitted
    from ``item_ids``. Rows with a null or duplicate ``doc_id`` are evaluated on their own text. An
    empty benchmark matches nothing, an empty corpus returns no rows, and other columns of either
    table are ignored.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            not 1 <= self.shingle_words <= self.window_words
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "A shingle must fit a window, and containment must be in (0, 1]."
            )

    def report(self, documents_df: DataFrame, benchmark_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids`` per row.

        ``n_hit`` counts the words covered by a match. ``spans`` are the maximal runs of those
        words, as zero-based, end-exclusive ranges.
        """
        word_counts_df, matches_df, windows_df = self._search(
            documents_df, benchmark_df
        )
        item_lookup = Lookup(
            stage(windows_df.select("window", "item_id").distinct()), "window"
        )
        items_df = (
            item_lookup.join(matches_df.select("key", "window").distinct())
            .groupBy("key")
            .agg(array_sort(collect_set("item_id")).alias("item_ids"))
        )
        report_df = word_counts_df.join(_merge_spans(matches_df), "key", "left").join(
            items_df, "key", "left"
        )
        return report_df.select(
            "key.doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("spans", array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )

    def drop_contaminated(
        self, documents_df: DataFrame, benchmark_df: DataFrame
    ) -> DataFrame:
        """Drop rows that match any benchmark window, preserving all columns."""
        _, matches_df, _ = self._search(documents_df, benchmark_df)
        return anti_join_keys(documents_df, stage(matches_df.select("key").distinct()))

    def _search(
        self, documents_df: DataFrame, benchmark_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return per-row word counts, verified window matches and each item's windows."""
        texts_df = select_id_and_text(documents_df).select(
            row_key().alias("key"), "text"
        )
        windows_df = stage(self._windows(benchmark_df))
        order = least(size("words"), lit(self.shingle_words))
        ngram_orders = [
            length for (length,) in windows_df.select(order).distinct().collect()
        ] or [1]

        shingles_df = windows_df.dropDuplicates(["window"]).select(
            "window",
            "words",
            order.alias("order"),
            posexplode("shingles").alias("at", "shingle"),
        )
        hashes_df = windows_df.select(explode("shingles").alias("shingle"))
        frequencies_df = stage(
            _count_shingles(texts_df, ngram_orders, _ShingleBloomFilter(hashes_df))
        )
        prefixes_df = stage(
            self._prefixes(Lookup(frequencies_df, "shingle").join(shingles_df, "left"))
        )

        find_candidates = partial(
            self._candidates, ngram_orders, _ShingleBloomFilter(prefixes_df).passing
        )
        scanned_df = stage(
            _flat_map_texts(texts_df, find_candidates, _CANDIDATE_SCHEMA)
        )
        candidates_df = Lookup(prefixes_df, "shingle").join(
            scanned_df.where("shingle IS NOT NULL")
        )
        word_counts_df = scanned_df.where("shingle IS NULL").select("key", "n_words")
        return word_counts_df, stage(self._verified(candidates_df)), windows_df

    def _windows(self, benchmark_df: DataFrame) -> DataFrame:
        """Return ``item_id``, ``words``, ``shingles`` and ``window``, a digest of the words."""

        def iter_windows(text: bytes) -> Iterator[tuple]:
            if words := plain_words(text):
                length = min(self.window_words, len(words))
                order = min(self.shingle_words, length)
                shingles = _hash_shingles(word_hashes(words), order).tolist()
                for start in range(len(words) - length + 1):
                    yield words[start : start + length], shingles[
                        start : start + length - order + 1
                    ]

        windows_df = _flat_map_texts(
            benchmark_df.select("item_id", "text"), iter_windows, _WINDOW_SCHEMA
        )
        window_text = array_join(col("words").cast("array<string>"), " ")
        return windows_df.withColumn("window", unhex(sha2(window_text, 256)))

    def _needed(self) -> Column:
        """Return the minimum number of a window's shingles required for a match."""
        return ceil(F.round(_n_shingles() * self.containment, 9))

    def _prefixes(self, shingles_df: DataFrame) -> DataFrame:
        rarest_first = Window.partitionBy("window").orderBy(
            asc_nulls_first("frequency"), "at"
        )
        ranked_df = shingles_df.withColumn("rank", row_number().over(rarest_first))
        prefixes_df = ranked_df.where(col("rank") <= _n_shingles() - self._needed() + 1)
        return prefixes_df.select("shingle", "window", "words", "order", "at")

    def _candidates(
        self,
        ngram_orders: list[int],
        probe_filter: Callable[[np.ndarray], np.ndarray],
        text: bytes,
    ) -> Iterator[tuple]:
        """Yield each candidate prefix shingle with its context, then a row with a null shingle.

        ``n_words`` counts the words read so far: either the whole text, or at least a full window
        from the start of the shingle.
        """
        for offset, words, core in _iter_overlapping_chunks(
            text, self.window_words - 1
        ):
            n_words = offset + len(words)
            hashes = word_hashes(words)
            for order in ngram_orders:
                # A shorter shingle always covers its entire item, so it needs no extra context.
                margin = self.window_words - order if order == self.shingle_words else 0
                shingles = _hash_shingles(hashes, order)
                for pos in (core.start + probe_filter(shingles[core])).tolist():
                    context_start = max(pos - margin, 0)
                    context = words[context_start : pos + order + margin]
                    yield n_words, shingles[
                        pos
                    ], offset + pos, offset + context_start, context
        yield n_words, None, None, None, None

    def _verified(self, candidates_df: DataFrame) -> DataFrame:
        start = col("position") - col("at")
        length = size("words")
        is_long_enough = col("n_words") >= length
        is_in_bounds = start.between(0, col("n_words") - length)

        def shingle_matches_at(pos: Column) -> Column:
            context_pos = (start - col("context_start") + pos).cast("int")
            return F.slice("context", context_pos, col("order")) == F.slice(
                "words", pos, col("order")
            )

        n_matched = size(F.filter(sequence(lit(1), _n_shingles()), shingle_matches_at))
        is_match = when(is_long_enough & is_in_bounds, n_matched >= self._needed())
        return candidates_df.where(is_match).select(
            "key", "window", start.alias("start"), length.alias("length")
        )


def _n_shingles() -> Column:
    return size("words") - col("order") + 1


def _hash_shingles(hashes: np.ndarray, order: int) -> np.ndarray:
    return ngram_hashes(hashes, order).view(np.int64)


def _iter_overlapping_chunks(
    text: bytes, margin: int
) -> Iterator[tuple[int, list[bytes], slice]]:
    """Yield overlapping chunks of a text as ``(word offset, words, core slice)``.

    Each word is in exactly one core slice, with ``margin`` words of context on each side where the
    text has them.
    """
    offset, words, start = 0, [], 0
    for chunk, next_chunk in pairwise(chain(iter_plain_word_chunks(text), [None])):
        words += chunk
        stop = len(words) if next_chunk is None else max(len(words) - margin, start)
        yield offset, words, slice(start, stop)
        n_consumed = max(stop - margin, 0)
        offset = offset + n_consumed
        words = words[n_consumed:]
        start = stop - n_consumed


def _count_shingles(
    texts_df: DataFrame, ngram_orders: list[int], bloom_filter: _ShingleBloomFilter
) -> DataFrame:
    """Return the corpus-wide ``frequency`` of each ``shingle`` that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashed_texts = (
                map(word_hashes, iter_plain_word_chunks(text))
                for text in to_utf8_list(batch["text"])
            )
            hash_arrays = [
                hashes
                for chunks in hashed_texts
                for hashes in iter_ngram_hashes(chunks, ngram_orders)
            ]
            for start, stop in split_ranges_by_size(
                np.array(list(map(len, hash_arrays))), _SHINGLES_PER_BATCH
            ):
                shingles = np.concatenate(hash_arrays[start:stop]).view(np.int64)
                distinct, counts = np.unique(
                    shingles[bloom_filter.passing(shingles)], return_counts=True
                )
                yield pa.record_batch({"shingle": distinct, "n": counts})

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, "shingle long, n long"
    )
    return partial_counts_df.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _flat_map_texts(texts_df: DataFrame, flat_map_fn, schema: str) -> DataFrame:
    """Apply ``flat_map_fn`` to each text, prepending the first input column to each output row."""
    key_field = texts_df.schema[0]
    fields = StructType.fromDDL(schema)
    row_type = to_arrow_type(fields)

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            indexed_texts = enumerate(to_utf8_list(batch["text"]))
            indexed_rows = (
                (index, row)
                for index, text in indexed_texts
                for row in flat_map_fn(text)
            )
            for chunk in batched(indexed_rows, _ROWS_PER_BATCH):
                indices, rows = zip(*chunk)
                output_batch = pa.RecordBatch.from_struct_array(
                    pa.array(rows, row_type)
                )
                yield output_batch.add_column(
                    0, key_field.name, batch.column(0).take(list(indices))
                )

    return texts_df.mapInArrow(flat_map_partition, StructType([key_field, *fields]))


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per ``key`` into ``spans`` of total length ``n_hit``.

    Intervals are merged in a sorted sweep, so only the merged spans are collected into one row.
    """
    end = F.max(col("start") + col("length")).alias("end")
    by_start = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        matches_df.groupBy("key", "start")
        .agg(end)
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("follows_gap").over(by_start))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return spans_df.groupBy("key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
