"""Quality filtering for training documents: two heuristic rules, then trained classifiers.

Each classifier is a logistic regression on hashed word and character n-grams, fitted to labelled
documents and calibrated by cross-validation. Scoring is one pass over Arrow batches, with
no shuffle, and the model has a fixed size of 4 MiB per label.
"""

import re
import warnings
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from citeloom.llm import logistic, ngrams
from citeloom.llm.batches import (
    map_texts,
    filter_texts,
    select_id_and_text,
    to_utf8_list,
)
from citeloom.llm.logistic import Classifier, SparseRow
from citeloom.llm.ngrams import bucket_counts, iter_chunks, word_hashes
from citeloom.llm.sampling import bounded_sample
from citeloom.storage import create_local_df, stage

LABELS = ("quality", "toxic")

_BUCKET_BITS = 19
_N_FEATURES = 2 << _BUCKET_BITS
_WORD_ORDERS, _CHARACTER_ORDERS = (1, 2), (3, 6)
# L2 norm of a text's character n-gram vector. For scale, each word n-gram present has value 1.
_CHARACTER_WEIGHT = 30.0
_REPEAT_WINDOW = 8
_SYMBOLS = b"#*$%&|<>"
_LINE_END = re.compile(b"\n")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_MODEL_SCHEMA = "label string, bias double, places array<int>, weights array<float>"
_REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, p_quality double, p_toxic double"
)


class TextMetrics(NamedTuple):
    """Statistics for one text, with words split on ASCII whitespace."""

    n_words: int
    word_chars: int  # code points in words
    n_symbols: int  # characters among # * $ % & | < >
    n_dup_lines: int  # non-blank lines that duplicate an earlier line
    n_repeat_words: (
        int  # words covered by an 8-gram that occurs more than once in the text
    )


def compute_text_metrics(text: bytes) -> TextMetrics:
    """Compute the metrics, retaining and comparing only 64-bit hashes of lines and n-grams."""
    hash_chunks, word_chars = [], 0
    for chunk in iter_chunks(text):
        hash_chunks.append(word_hashes(words := chunk.split()))
        word_chars += len(b"".join(words).translate(None, _CONTINUATION_BYTES))
    line_chunks = (
        list(filter(bytes.strip, chunk.split(b"\n")))
        for chunk in iter_chunks(text, _LINE_END)
    )
    return TextMetrics(
        n_words=sum(map(len, hash_chunks)),
        word_chars=word_chars,
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(_find_duplicate_hashes(list(map(word_hashes, line_chunks)))),
        n_repeat_words=_count_repeat_words(
            list(ngrams.iter_ngram_hashes(hash_chunks, [_REPEAT_WINDOW]))
        ),
    )


def _find_duplicate_hashes(hash_chunks: list[np.ndarray]) -> np.ndarray:
    """Return every occurrence of each hash after its first, in ascending order."""
    hashes = np.concatenate(hash_chunks)
    hashes.sort()
    return hashes[1:][hashes[1:] == hashes[:-1]]


def _count_repeat_words(ngram_chunks: list[np.ndarray]) -> int:
    duplicates = _find_duplicate_hashes(ngram_chunks)
    count = 0
    last_start = -_REPEAT_WINDOW
    for chunk in ngram_chunks if len(duplicates) else ():
        is_repeated = (
            duplicates.take(np.searchsorted(duplicates, chunk), mode="clip") == chunk
        )
        starts = np.append(last_start, np.flatnonzero(is_repeated))
        count += int(np.minimum(np.diff(starts), _REPEAT_WINDOW).sum())
        last_start = starts[-1] - len(chunk)
    return count


def features(text: bytes) -> SparseRow:
    """Extract binary word n-gram features and square-rooted character n-gram frequencies.

    Binary features let a single word matter in a long text; the relative frequencies describe the
    text as a whole. A word that repeats the previous one is replaced by the current run length,
    so that the model learns to detect keyword stuffing regardless of the word used.
    """
    word_buckets, _ = bucket_counts(
        _iter_word_and_window_hashes(text), _WORD_ORDERS, _BUCKET_BITS
    )
    char_chunks = map(ngrams.code_points, ngrams.iter_decoded_chunks(text))
    char_buckets, counts = bucket_counts(char_chunks, _CHARACTER_ORDERS, _BUCKET_BITS)
    char_values = _CHARACTER_WEIGHT * np.sqrt(counts / counts.sum())
    indices = np.concatenate([word_buckets, char_buckets + (1 << _BUCKET_BITS)])
    return indices, np.concatenate(
        [np.ones(len(word_buckets)), char_values], dtype=np.float32
    )


def _iter_word_and_window_hashes(text: bytes) -> Iterator[np.ndarray]:
    last_hash, run_length = np.zeros(1, np.uint64), 0
    for chunk in iter_chunks(ngrams.normalise_ascii(text)):
        hashes = np.concatenate([last_hash, word_hashes(chunk.split())])
        positions = np.arange(run_length + 1, run_length + len(hashes), dtype=np.uint64)
        repeats = positions - np.maximum.accumulate(
            positions * (hashes[1:] != hashes[:-1])
        )
        yield np.where(repeats > 0, repeats, hashes[1:])
        last_hash = hashes[-1:]
        run_length = int(repeats[-1]) if len(repeats) else run_length


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a document must pass. The first two are the base rules, which need no model."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_quality: float = 0.5
    max_toxicity: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """One classifier per trainable label in ``LABELS``; a missing classifier rejects nothing.

    Null and empty texts have no words and fail the base rules. Long texts are not truncated. Each
    row is scored on its own text, regardless of its id, and probability thresholds are inclusive.
    An empty corpus returns no rows.
    """

    classifiers: Mapping[str, Classifier]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 6_000,
        max_bytes: int = 24 << 20,
    ) -> "QualityModel":
        """Train on a sample of labelled documents capped at ``max_rows`` and ``max_bytes`` of text.

        ``labels`` has ``doc_id``, ``quality`` and optionally ``toxic``, each 0 or 1. Null labels,
        null texts and ids present in only one table are ignored. A label is skipped with a
        warning unless the sample contains both classes.
        """
        label_cols = [name for name in LABELS if name in labels.columns]
        valid_labels = (
            labels.select("doc_id", *(col(name).cast("boolean") for name in label_cols))
            .dropna(how="all", subset=label_cols)
            .join(documents.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = (
            valid_labels.distinct()
            .orderBy(xxhash64("doc_id"), *label_cols)
            .limit(max_rows)
        )
        examples = stage(
            select_id_and_text(documents).join(broadcast(sampled_labels), "doc_id")
        )
        sample = (
            bounded_sample(examples, [], max_rows, max_bytes).toArrow().sort_by("lot")
        )
        feature_vectors = map(features, to_utf8_list(sample["text"]))
        rows = [
            (indices, values.astype(np.float16)) for indices, values in feature_vectors
        ]
        feature_matrix = logistic.Columns.of(rows, _N_FEATURES)
        classifiers = {}
        rows.clear()
        for name in label_cols:
            if model := logistic.fit(
                feature_matrix, sample[name].cast("double").to_numpy()
            ):
                classifiers[name] = model
            else:
                warnings.warn(
                    f"No model for {name!r}: it needs both values.", stacklevel=2
                )
        return cls(classifiers)

    def report(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return ``doc_id``, ``TextMetrics``, ``base_failed``, ``kept`` and both probabilities.

        A probability is null if its label has no classifier. Other input columns are ignored.
        """
        broadcast_models = self._broadcast(documents.sparkSession)

        def evaluate_batch(texts: list[bytes]) -> list[tuple]:
            return [
                _evaluate_text(text, broadcast_models.value, thresholds)
                for text in texts
            ]

        return map_texts(documents, evaluate_batch, _REPORT_SCHEMA)

    def drop_rejected(
        self, documents: DataFrame, thresholds: Thresholds = Thresholds()
    ) -> DataFrame:
        """Return the rows that ``report`` marks as kept, preserving all columns."""
        broadcast_models = self._broadcast(documents.sparkSession)

        def compute_keep_mask(texts: list[bytes]) -> list[bool]:
            results = (
                _evaluate_text(text, broadcast_models.value, thresholds)
                for text in texts
            )
            return [is_kept for *_, is_kept, _, _ in results]

        return filter_texts(documents, compute_keep_mask)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        rows = []
        for name, model in self.classifiers.items():
            indices = np.flatnonzero(model.weights)
            rows.append(
                (name, model.bias, indices.tolist(), model.weights[indices].tolist())
            )
        create_local_df(spark, rows, _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        classifiers = {}
        for name, bias, indices, values in (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        ):
            weights = np.zeros(_N_FEATURES, np.float32)
            weights[indices] = values
            classifiers[name] = Classifier(weights, bias)
        return cls(classifiers)

    def _broadcast(self, spark: SparkSession):
        params = {
            name: (model.weights, model.bias)
            for name, model in self.classifiers.items()
        }
        return spark.sparkContext.broadcast(params)


def _evaluate_text(
    text: bytes, models: Mapping[str, tuple], thresholds: Thresholds
) -> tuple:
    metrics = compute_text_metrics(text)
    vector = features(text)
    quality, toxicity = (
        Classifier(*models[name]).probability(vector) if name in models else None
        for name in LABELS
    )
    base_failed = (
        metrics.n_words < thresholds.min_words
        or 100 * metrics.n_repeat_words
        > thresholds.max_repeat_percent * metrics.n_words
    )
    is_kept = (
        not base_failed
        and (quality is None or quality >= thresholds.min_quality)
        and (toxicity is None or toxicity <= thresholds.max_toxicity)
    )
    return *metrics, base_failed, is_kept, quality, toxicity
