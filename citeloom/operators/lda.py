"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib's online LDA keeps all topics in one process and cannot resume from a saved model. This
implementation runs on ``TermMatrix``, so it supports any vocabulary size and streaming updates.
"""

import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, posexplode

from citeloom.operators.joins import Lookup
from citeloom.operators.seeding import Seeds
from citeloom.operators.sparse import Block, deterministic_uniform
from citeloom.operators.term_matrix import TermMatrix, TermWeights
from citeloom.storage import save_table

N_TOPICS = 10

# Initial weights are uniformly distributed around 1 with a standard deviation of 0.1.
_INIT_HALF_WIDTH = 0.1 * 3**0.5
# A document has converged once the mean absolute change in its topic counts is below this.
_CONVERGENCE_TOLERANCE = 1e-3
_EPSILON = 1e-100
# ``digamma`` allocates about eight arrays the size of its input, so chunk it to bound memory.
_ROWS_PER_CHUNK = 4_096


def digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive ``x`` using four recurrence steps and the asymptotic series."""
    shifted = x + 4
    inv_sq = 1 / (shifted * shifted)
    product = x * (x + 3)
    correction = (2 * x + 3) * (2 * product + 2) / (product * (product + 2))
    return (
        np.log(shifted)
        - 0.5 / shifted
        - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
        - correction
    )


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive ``x`` using the same approach as ``digamma``."""
    shifted = x + 4
    inv_sq = 1 / (shifted * shifted)
    product = x * (x + 3)
    series = (
        math.log(math.tau) / 2 + (1 / 12 - inv_sq * (1 / 360 - inv_sq / 1260)) / shifted
    )
    return (
        (shifted - 0.5) * np.log(shifted)
        - shifted
        + series
        - np.log(product * (product + 2))
    )


@dataclass(frozen=True)
class Lda:
    """LDA hyperparameters. Model state is a ``TermWeights`` with one column per topic."""

    n_topics: int = N_TOPICS
    prior: float = 0.1
    seed: int = 100
    passes: int = 10
    batches: int = 3
    decay: float = 0.5
    max_iterations: int = 100

    def start(self, matrix: TermMatrix) -> TermWeights:
        """Initialize the topics, biased toward an initial clustering of the documents.

        With uniform initialization, short titles tend to converge to merged or split topics.
        """
        k = self.n_topics
        seeds = Seeds.of(matrix, self.n_topics, self.seed)
        noise = matrix.new_weights(
            lambda _, ids: deterministic_uniform(ids, k, self.seed), peak_width=2 * k
        )
        return noise.beside(seeds.sums).update(
            lambda _, r: 1 + _INIT_HALF_WIDTH * r[:, :k] + r[:, k:]
        )

    def resume(self, matrix: TermMatrix, model: "TopicModel") -> TermWeights:
        """Load a saved model's weights. ``matrix`` must be built with that model's dictionary."""
        weights_df = model.table.select("term_id", col("strengths").alias("values"))
        return matrix.stored_weights(
            weights_df, self.n_topics, peak_width=2 * self.n_topics
        )

    def fit(self, matrix: TermMatrix) -> TermWeights:
        """Train the model and return the term weights after the final pass."""
        return deque(self.passes_over(matrix), maxlen=1).pop()

    def passes_over(self, matrix: TermMatrix) -> Iterator[TermWeights]:
        """Yield the term weights after each training pass of ``batches`` mini-batch updates.

        Update ``t`` uses the learning rate ``(2 + t) ** -decay``. The final pass is a single
        full-batch update, so that all documents are weighted equally in the result.
        """
        term_weights = self.start(matrix)
        mini_batches = matrix.mini_batches(self.batches)
        for epoch in range(self.passes - 1):
            for step, batch in enumerate(mini_batches, epoch * self.batches):
                counts = self.expected_counts(term_weights, batch)
                rate = (2 + step) ** -self.decay
                term_weights = self._blend(
                    term_weights, 1 - rate, counts, rate * self.batches
                )
            yield term_weights
        yield self._blend(term_weights, 0, self.expected_counts(term_weights), 1)

    def absorb(self, term_weights: TermWeights, totals: np.ndarray) -> TermWeights:
        """Apply a streaming variational Bayes update for new documents (Broderick et al., 2013).

        The current weights act as the prior, so neither the total stream size nor a learning rate
        is needed. The update only requires the weights of the terms in the new documents and each
        topic's ``totals`` over the full vocabulary.
        """
        posterior = term_weights
        rest = totals - _compute_topic_totals(term_weights)
        for _ in range(self.passes):
            posterior = self._blend(
                term_weights, 1, self.expected_counts(posterior, rest=rest), 1
            )
        return posterior

    def expected_counts(
        self,
        term_weights: TermWeights,
        batch: TermMatrix | None = None,
        rest: np.ndarray | float = 0,
    ) -> TermWeights:
        """Compute the expected topic-term counts (E-step) for one batch or for all documents.

        ``rest`` is each topic's total weight over the terms missing from the matrix.
        """
        totals = _compute_topic_totals(term_weights) + rest

        def run_e_step(block: Block, block_weights: np.ndarray):
            exp_elog_beta = _exp_dirichlet_expectation(block_weights, totals)
            exp_elog_theta = _exp_digamma(self._infer(block, exp_elog_beta))
            phi_norm = block.entry_products(exp_elog_theta, exp_elog_beta)
            phi_norm += _EPSILON
            scaled_block = replace(
                block, values=np.divide(block.values, phi_norm, out=phi_norm)
            )
            return scaled_block.transposed_times(
                exp_elog_theta
            ) * exp_elog_beta, np.zeros(self.n_topics)

        return term_weights.sweep(run_e_step, batch)[0]

    def mixtures(self, term_weights: TermWeights) -> DataFrame:
        """Return each document's topic distribution and length: ``(doc_id, weights, n_tokens)``."""
        totals = _compute_topic_totals(term_weights)

        def build_columns(block: Block, block_weights: np.ndarray) -> tuple:
            return (
                block.doc_ids,
                self._mixtures(block, block_weights, totals),
                _count_doc_tokens(block),
            )

        return term_weights.visit(
            build_columns, "doc_id long, weights array<double>, n_tokens int"
        )

    def word_topics(self, term_weights: TermWeights) -> DataFrame:
        """Return topic assignments per document and term: ``(doc_id, term, n, topic, shares)``.

        Each share is the document's topic weight times the term's probability in that topic,
        normalized to sum to 1. ``topic`` is the argmax, with ties going to the lowest index.
        """
        totals = _compute_topic_totals(term_weights)

        def build_columns(block: Block, block_weights: np.ndarray) -> tuple:
            doc_topics = self._mixtures(block, block_weights, totals)
            term_probs = block_weights / totals
            shares = doc_topics[block.rows] * term_probs[block.columns]
            shares /= shares.sum(axis=1, keepdims=True)
            entries = (
                block.doc_ids[block.rows],
                block.terms[block.columns],
                block.values,
            )
            return *entries, shares.argmax(axis=1), shares

        term_lookup = Lookup(
            term_weights.matrix.terms.select("term_id", "term"), "term_id"
        )
        schema = "doc_id long, term_id long, n int, topic int, shares array<double>"
        joined_df = term_lookup.join(
            term_lookup.ready(term_weights.visit(build_columns, schema))
        )
        return joined_df.select("doc_id", "term", "n", "topic", "shares")

    def bounds(self, term_weights: TermWeights) -> DataFrame:
        """Return each document's log-likelihood lower bound: ``(doc_id, n_tokens, log_bound)``.

        This is the mean-field bound (Blei, Ng and Jordan, 2003) with the term probabilities fixed.
        """
        totals = _compute_topic_totals(term_weights)
        prior = np.full(self.n_topics, self.prior)

        def build_columns(block: Block, block_weights: np.ndarray) -> tuple:
            counts = self._infer(block, term_probs := block_weights / totals)
            elog_theta = digamma(counts) - digamma(counts.sum(axis=1, keepdims=True))
            log_phi_norm = np.log(block.entry_products(np.exp(elog_theta), term_probs))
            kl_divergence = ((counts - prior) * elog_theta).sum(axis=1)
            kl_divergence += _log_beta(prior) - _log_beta(counts)
            log_likelihood = np.bincount(
                block.rows, block.values * log_phi_norm, block.n_docs
            )
            return (
                block.doc_ids,
                _count_doc_tokens(block),
                np.minimum(log_likelihood - kl_divergence, 0),
            )

        return term_weights.visit(
            build_columns, "doc_id long, n_tokens int, log_bound double"
        )

    def _mixtures(
        self, block: Block, block_weights: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        counts = self._infer(block, _exp_dirichlet_expectation(block_weights, totals))
        return counts / counts.sum(axis=1, keepdims=True)

    def _blend(
        self, current: TermWeights, retention: float, counts: TermWeights, scale: float
    ):
        k = self.n_topics
        smoothing = (1 - retention) * self.prior
        return current.beside(counts).update(
            lambda _, r: retention * r[:, :k] + scale * r[:, k:] + smoothing
        )

    def _infer(self, block: Block, exp_elog_beta: np.ndarray) -> np.ndarray:
        """Infer topic counts, including the prior, independently for each document."""
        return np.hstack(
            [self._settle(*chunk) for chunk in block.pieces(exp_elog_beta)]
        ).T

    def _settle(self, block: Block, exp_elog_beta: np.ndarray) -> np.ndarray:
        """Iterate the topics-by-documents counts to convergence. Memory is O(entries * topics)."""
        result = np.full((self.n_topics, block.n_docs), self.prior)
        lengths = np.diff(block.starts)
        docs = np.flatnonzero(lengths)
        lengths, term_freqs = lengths[docs], block.values
        entry_beta = np.ascontiguousarray(exp_elog_beta[block.columns].T)
        counts = np.ones((self.n_topics, len(docs)))
        is_active = np.ones(len(docs), dtype=bool)
        for _ in range(self.max_iterations):
            if not len(docs):
                break
            exp_elog_theta = np.exp(digamma(counts))
            phi_norm = (
                np.einsum(
                    "kn,kn->n", np.repeat(exp_elog_theta, lengths, axis=1), entry_beta
                )
                + _EPSILON
            )
            doc_sums = np.add.reduceat(
                entry_beta * (term_freqs / phi_norm),
                np.cumsum(lengths) - lengths,
                axis=1,
            )
            previous = counts
            counts = np.where(is_active, self.prior + exp_elog_theta * doc_sums, counts)
            is_active &= np.abs(counts - previous).mean(axis=0) > _CONVERGENCE_TOLERANCE
            if is_active.mean() < 0.7:
                result[:, docs] = counts
                mask = np.repeat(is_active, lengths)
                entry_beta = entry_beta.compress(mask, 1)
                term_freqs = term_freqs[mask]
                counts = counts.compress(is_active, 1)
                docs = docs[is_active]
                lengths = lengths[is_active]
                is_active = is_active[is_active]
        result[:, docs] = counts
        return result


def _compute_topic_totals(term_weights: TermWeights) -> np.ndarray:
    return term_weights.total(lambda _, rows: rows.sum(axis=0))[0]


def _count_doc_tokens(block: Block) -> np.ndarray:
    return np.bincount(block.rows, block.values, block.n_docs)


def _log_beta(counts: np.ndarray) -> np.ndarray:
    return log_gamma(counts).sum(axis=-1) - log_gamma(counts.sum(axis=-1))


def _exp_dirichlet_expectation(weights: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return _exp_digamma(weights, digamma(totals))


def _exp_digamma(rows: np.ndarray, offset: np.ndarray | float = 0) -> np.ndarray:
    result = np.empty_like(rows, dtype=float)
    for start in range(0, len(rows), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        result[chunk] = np.exp(digamma(rows[chunk]) - offset)
    return result


@dataclass(frozen=True)
class TopicModel:
    """A trained model in one table: the dictionary columns plus per-topic ``strengths``."""

    table: DataFrame

    @classmethod
    def of(cls, term_weights: TermWeights) -> "TopicModel":
        return cls(
            term_weights.to_table().drop("fit").withColumnRenamed("values", "strengths")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> "TopicModel":
        return TopicModel(save_table(self.table, path))

    @property
    def dictionary(self) -> DataFrame:
        return self.table.drop("strengths")

    def topics(self) -> DataFrame:
        """Return each term's probability in each topic: ``(topic, term, weight)``."""
        entries_df = self.table.select(
            "term", posexplode("strengths").alias("topic", "strength")
        )
        # One row per topic, so it is small enough to broadcast.
        totals_df = entries_df.groupBy("topic").agg(F.sum("strength").alias("total"))
        weight = (col("strength") / col("total")).alias("weight")
        return entries_df.join(broadcast(totals_df), "topic").select(
            "topic", "term", weight
        )
