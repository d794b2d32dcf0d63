"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Document
frequencies are computed over all labelled documents. Each language's centroids are fitted by
spherical k-means on a bounded sample, so its scripts and registers need not share one centroid. A
text is assigned the language of the centroid with the highest cosine similarity, unless that
similarity is far below what is typical for labelled texts of the same length.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from citeloom.llm.batches import map_texts, slice_text_batches, to_utf8_list
from citeloom.llm.ngrams import (
    bucket_counts,
    code_points,
    iter_decoded_chunks,
    occupied_buckets,
)
from citeloom.llm.sampling import bounded_sample
from citeloom.storage import create_local_df, stage

UNDETERMINED = "und"

_NGRAM_ORDERS = (1, 2, 3)
_BUCKET_BITS = 16
_MAX_MODEL_BYTES = 256 << 20
_KMEANS_ITERATIONS = 25
_LETTER = regex.compile(r"\p{L}")
# Texts are compared within length bands, keyed by the bit length of their distinct n-gram count.
_N_LENGTH_BANDS = _BUCKET_BITS + 2

_CENTROID_SCHEMA = "lang string, number long, weights array<float>, usual array<double>"
_REPORT_SCHEMA = "lang string, nearest_lang string, similarity double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``idf`` of each n-gram bucket and a DataFrame with one row per centroid."""

    idf: np.ndarray
    centroids: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        centroids_per_language: int = 4,
        max_rows: int = 1_000,
        max_bytes: int = 8 << 20,
    ) -> "LanguageModel":
        """Fit on ``text`` and ``lang`` only, ignoring rows with a null language or no letters.

        Each language's centroids are fitted on a deduplicated sample of at most ``max_rows`` texts
        totalling at most ``max_bytes``. Languages with few texts get fewer centroids.
        """
        labelled = documents.select("lang", "text").filter(
            col("lang").isNotNull() & _has_letter(col("text"))
        )
        idf = _compute_idf(labelled)

        def fit_language(group: pa.Table) -> pa.Table:
            texts = group.sort_by("lot")["text"]
            vectors = [
                v
                for v in _iter_tfidf_vectors(to_utf8_list(texts), _kinds(), idf)
                if len(v[0])
            ]
            centroids, baselines = _fit_centroids(vectors, centroids_per_language)
            return pa.table(
                {
                    "lang": pa.repeat(group["lang"][0], len(centroids)),
                    "number": np.arange(len(centroids)),
                    "weights": pa.array(list(centroids), pa.list_(pa.float32())),
                    "usual": pa.array(
                        [baselines] * len(centroids), pa.list_(pa.float64())
                    ),
                }
            )

        sample = bounded_sample(labelled, ["lang"], max_rows, max_bytes)
        return cls(
            idf,
            stage(sample.groupBy("lang").applyInArrow(fit_language, _CENTROID_SCHEMA)),
        )

    def predict(self, documents: DataFrame, reject_below: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``nearest_lang``, ``similarity`` and ``rejected`` per row.

        ``similarity`` is the cosine similarity to the nearest centroid, from 0 to 1, with ties
        broken by language in code point order. A text is rejected, with ``lang`` set to ``und``,
        if its similarity is below ``reject_below`` times the median for labelled texts of that
        language and length.

        Null or empty texts, texts with no letters, and all texts if the model has no centroids,
        are rejected with ``und`` in both language columns and similarity 0. Long texts are not
        truncated. Predictions depend only on ``text``, so ids may be null or duplicated and other
        columns are ignored. Empty input produces no rows.
        """
        if self.centroids.count() * (4 << _BUCKET_BITS) > _MAX_MODEL_BYTES:
            raise ValueError(
                "The model is too large to broadcast; fit fewer centroids."
            )
        table = self.centroids.toArrow().sort_by(
            [("lang", "ascending"), ("number", "ascending")]
        )
        languages = table["lang"].to_pylist()
        baselines = table["usual"].to_pylist()
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        weights_by_bucket = np.ascontiguousarray(
            weights.reshape(-1, 1 << _BUCKET_BITS).T
        )
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (_kinds(), self.idf, weights_by_bucket)
        )

        def classify(
            buckets: np.ndarray, values: np.ndarray, centroids: np.ndarray
        ) -> tuple:
            if not (len(buckets) and languages):
                return UNDETERMINED, UNDETERMINED, 0.0, True
            similarities = values @ centroids.take(buckets, axis=0)
            best_index = int(similarities.argmax())
            similarity = min(float(similarities[best_index]), 1.0)
            rejected = (
                similarity
                < reject_below * baselines[best_index][len(buckets).bit_length()]
            )
            nearest_lang = languages[best_index]
            return (
                UNDETERMINED if rejected else nearest_lang,
                nearest_lang,
                similarity,
                rejected,
            )

        def predict_batch(texts: list[bytes]) -> list[tuple]:
            word_char_mask, idf, centroids = broadcast_model.value
            return [
                classify(*vector, centroids)
                for vector in _iter_tfidf_vectors(texts, word_char_mask, idf)
            ]

        return map_texts(documents, predict_batch, _REPORT_SCHEMA)

    def save(self, path: str) -> None:
        """Write the model under ``path``. An existing model is never overwritten."""
        idf_df = create_local_df(
            self.centroids.sparkSession, [(self.idf,)], "idf array<float>"
        )
        idf_df.write.parquet(f"{path}/idf")
        self.centroids.write.parquet(f"{path}/centroids")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        (idf,) = spark.read.parquet(f"{path}/idf").first()
        centroids = spark.read.schema(_CENTROID_SCHEMA).parquet(f"{path}/centroids")
        return cls(np.array(idf, np.float32), centroids)


def _has_letter(text: Column) -> Column:
    """Check for a letter, trying a prefix first as Spark decodes the whole text before matching."""
    return text.substr(1, 32).rlike(_LETTER.pattern) | text.rlike(_LETTER.pattern)


def _kinds() -> np.ndarray:
    """Build a mask, indexed by code point, of word characters (Unicode letters and marks)."""
    all_code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    characters = all_code_points.decode("utf-32-le", "surrogatepass")
    word_char_mask = np.zeros(len(characters), bool)
    for match in regex.finditer(r"[\p{L}\p{M}]+", characters):
        word_char_mask[match.start() : match.end()] = True
    return word_char_mask


def _iter_normalised_chunks(
    text: bytes, word_char_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield code point chunks of the lower-cased words, separated and padded by single spaces.

    A text with no letters yields one empty chunk.
    """
    if not any(map(_LETTER.search, iter_decoded_chunks(text))):
        yield code_points("")
        return
    prefix, prev_in_word = " ", True
    for chunk, next_chunk in pairwise(chain(iter_decoded_chunks(text), [None])):
        # Normalise final sigma, the only lower-case form that depends on the following character.
        lowered = chunk.lower().replace("ς", "σ")
        characters = code_points(prefix + lowered + " " * (next_chunk is None))
        in_word = np.concatenate(
            [[prev_in_word], word_char_mask.take(characters.view(np.int64))]
        )
        # Branchless alternative to ``np.where``: letters and marks have code points above space.
        yield np.maximum(characters * in_word[1:], ord(" "))[in_word[1:] | in_word[:-1]]
        prefix, prev_in_word = "", in_word[-1]


def _count_ngrams(
    text: bytes, word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return bucket_counts(
        _iter_normalised_chunks(text, word_char_mask), _NGRAM_ORDERS, _BUCKET_BITS
    )


def _iter_tfidf_vectors(
    texts: list[bytes], word_char_mask: np.ndarray, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text in texts:
        buckets, counts = _count_ngrams(text, word_char_mask)
        values = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
        yield buckets, values / np.linalg.norm(values)


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF over all labelled texts, using an extra bucket for the document count."""
    n_buckets = 1 << _BUCKET_BITS
    broadcast_mask = labelled.sparkSession.sparkContext.broadcast(_kinds())

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets + 1, np.int64)
        for batch in slice_text_batches(batches):
            counts[n_buckets] += len(batch)
            for text in to_utf8_list(batch["text"]):
                chunks = _iter_normalised_chunks(text, broadcast_mask.value)
                # NumPy fancy indexing increments a duplicated index only once.
                counts[occupied_buckets(chunks, _NGRAM_ORDERS, _BUCKET_BITS)] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_document_frequencies, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_buckets + 1)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _fit_centroids(
    vectors: list[tuple[np.ndarray, np.ndarray]], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means, returning up to ``k`` unit centroids and the similarity baselines.

    Each length band's baseline is the median cosine similarity of its vectors to their centroids.
    """
    if not vectors:
        return np.empty((0, 0)), np.empty(0)
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((1 << _BUCKET_BITS, k), np.float32)
        for (buckets, values), cluster in zip(vectors, assignments, strict=True):
            sums[buckets, cluster] += values
        norms = np.linalg.norm(sums, axis=0)
        centroids = sums / np.where(norms > 0, norms, 1)
        similarities = np.array(
            [values @ centroids.take(buckets, axis=0) for buckets, values in vectors]
        )
        assignments, prev_assignments = similarities.argmax(axis=1), assignments
        if np.array_equal(assignments, prev_assignments):
            break
    bands = np.array([len(buckets).bit_length() for buckets, _ in vectors])
    observed_bands = np.unique(bands)
    medians = [
        np.median(similarities[bands == band].max(axis=1)) for band in observed_bands
    ]
    # Below the shortest labelled texts, similarity scales with the square root of the n-gram count.
    log2_length_ratio = np.minimum(np.arange(_N_LENGTH_BANDS) - observed_bands[0], 0)
    baselines = np.interp(
        np.arange(_N_LENGTH_BANDS), observed_bands, medians
    ) * np.sqrt(2.0**log2_length_ratio)
    return np.ascontiguousarray(centroids.T[norms > 0]), baselines
