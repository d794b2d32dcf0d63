"""Test distributed term weights against driver-side weights, and check memory usage."""

import pickle
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from citeloom import limits
from citeloom.operators import blocks, seeding
from citeloom.operators.lda import Lda, TopicModel
from citeloom.operators.sparse import Block
from citeloom.operators.term_matrix import TermMatrix
from tests.support import collect_tuples, measure_peak_memory

N_TERMS = 20_000


def make_term_matrix(spark, n_fits: int) -> TermMatrix:
    """Build a matrix where each document has ten rare terms and one topic term.

    There are three topics, each with a different number of documents.
    """
    ids = spark.range(N_TERMS).selectExpr(
        f"int(id * {n_fits} div {N_TERMS}) AS fit", "id"
    )
    rare_entries = ids.selectExpr(
        "fit", "id div 10 AS doc_id", "id AS term_id", "1D AS weight"
    )
    topic_term_expr = f"fit * {N_TERMS // n_fits} + int(sqrt(id div 10 % 9))"
    topic_entries = ids.selectExpr("fit", "id div 10", topic_term_expr, "1D")
    terms = ids.selectExpr("fit", "id AS term_id", "string(id) AS term")
    return TermMatrix.of(
        rare_entries.union(topic_entries), terms, 2 * count("*"), n_fits
    )


@pytest.fixture
def collected(monkeypatch) -> list[int]:
    """Record the serialized size in bytes of each `blocks.collect` result sent to the driver."""
    sizes, original_collect = [], blocks.collect

    def spy_collect(df):
        sizes.append(len(pickle.dumps(payloads := original_collect(df))))
        return payloads

    monkeypatch.setattr(blocks, "collect", spy_collect)
    return sizes


def collect_weight_values(weights) -> np.ndarray:
    rows = sorted(collect_tuples(weights.to_table().select("term_id", "values")))
    return np.array([values for _, values in rows])


def test_tree_reduce_preserves_sums_of_fits_sharing_a_shard(spark, settings):
    weights = make_term_matrix(spark, n_fits=2).new_weights(
        lambda _, ids: ids[:, None] * 1.0, 1
    )
    settings(limits.MODEL_BYTES, 8 * N_TERMS)
    sums, _ = weights.sweep(
        lambda block, _: block.sums_by(np.zeros(block.n_docs, int), 1)
    )
    assert collect_weight_values(sums).sum() == 2 * N_TERMS


def test_lda_inference_does_not_materialize_entry_by_topic_matrix():
    rng = np.random.default_rng(0)
    lda = Lda(max_iterations=3)
    n = 600_000
    block = Block.of(0, 0, np.arange(n) // 10, rng.integers(5_000, size=n), np.ones(n))
    term_topic_weights = rng.random((len(block.terms), lda.n_topics))
    tracemalloc.start()
    try:
        counts = lda._infer(block, term_topic_weights)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * n * lda.n_topics / 2
    last_batch = block.mini_batch(99, 100)
    assert np.allclose(
        counts[-last_batch.n_docs :],
        lda._infer(last_batch, term_topic_weights[last_batch.terms]),
        rtol=1e-12,
    )


def test_one_block_per_partition_when_blocks_exceed_parallelism(spark, settings):
    n_blocks = 2 * spark.sparkContext.defaultParallelism + 8
    settings(limits.BLOCK_ENTRIES, -(-2 * N_TERMS // n_blocks))
    partition_counts = (
        make_term_matrix(spark, n_fits=1).blocks.groupBy(spark_partition_id()).count()
    )
    assert [n for _, n in collect_tuples(partition_counts)] == [1] * n_blocks


def test_visit_processes_large_block_in_chunks(spark):
    entries = spark.range(100_000).selectExpr(
        "id div 10 doc_id", "id % 50 term_id", "1 weight"
    )
    terms = spark.range(50).selectExpr("id AS term_id", "string(id) AS term")
    matrix = TermMatrix.of(entries, terms, lit(1))
    weights = matrix.new_weights(lambda _, ids: ids[:, None] * 1.0, peak_width=1)

    def summarize_chunk(block, term_weights):
        return np.array([len(block.values)]), np.array(
            [block.times(term_weights).sum()]
        )

    sizes, sums = zip(
        *collect_tuples(weights.visit(summarize_chunk, "n long, total double"))
    )
    assert matrix.n_blocks == 1 and max(sizes) < 40_000
    assert (sum(sizes), sum(sums)) == (100_000, 2_000 * sum(range(50)))


def test_large_batch_updates_saved_topics_without_collecting_to_driver(
    spark, settings, collected
):
    matrix = make_term_matrix(spark, n_fits=1)
    lda = Lda(n_topics=2, passes=2)
    topic_weights = expr("array(1D + term_id % 3, 1D + term_id % 5)")
    model = TopicModel(matrix.terms.withColumn("strengths", topic_weights))

    def update_topics() -> np.ndarray:
        return collect_weight_values(
            lda.absorb(lda.resume(matrix, model), np.full(2, 4.0 * N_TERMS))
        )

    expected = update_topics()
    settings(limits.COLLECTED_ENTRIES, 1_000)
    collected.clear()
    assert np.allclose(update_topics(), expected, rtol=1e-9)
    assert sum(collected) < expected.nbytes / 100


def test_large_saved_model_is_not_broadcast_for_small_batch(spark, monkeypatch):
    terms = spark.range(300_000).selectExpr("id AS term_id", "string(id) AS term")
    topic_weights = expr("if(term_id % 2 = 0, array(9D, 0.1D), array(0.1D, 9D))")
    entries = spark.range(20).selectExpr(
        "id AS doc_id", "id * 15001 AS term_id", "1 AS weight"
    )
    matrix = TermMatrix.of(entries, terms, lit(20))
    lda = Lda(n_topics=2)
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda _: pytest.fail("sent whole")
    )
    mixtures_df = lda.mixtures(
        lda.resume(matrix, TopicModel(terms.withColumn("strengths", topic_weights)))
    )
    weights = [weights for _, weights, _ in sorted(collect_tuples(mixtures_df))]
    assert np.allclose(weights, [[11 / 12, 1 / 12], [1 / 12, 11 / 12]] * 10)


def make_random_block(n_entries: int, n_terms: int) -> Block:
    term_ids = np.random.default_rng(0).integers(n_terms, size=n_entries)
    return Block.of(0, 0, np.arange(n_entries) // 5, term_ids, np.ones(n_entries))


def test_lda_pass_over_short_titles_has_bounded_memory_per_title_and_topic():
    block = make_random_block(600_000, 5_000)
    lda = Lda(max_iterations=2)
    term_weights = 1 + np.random.default_rng(1).random((len(block.terms), lda.n_topics))
    weights_stub = SimpleNamespace(
        total=lambda func: [func(0, term_weights)],
        sweep=lambda kernel, _: kernel(block, term_weights),
    )
    counts, peak_bytes = measure_peak_memory(lambda: lda.expected_counts(weights_stub))
    assert np.allclose(counts.sum(axis=1), np.bincount(block.columns, block.values))
    assert peak_bytes < 5 * 8 * block.n_docs * lda.n_topics


def test_nearest_seed_search_avoids_sorted_copy_of_block():
    normalized_block = make_random_block(600_000, 20).normalized()
    vectors = np.random.default_rng(1).random((3, 20))
    candidates = [
        (0.0, n, normalized_block.terms, vector) for n, vector in enumerate(vectors)
    ]
    (nearest, sq_distances), peak_bytes = measure_peak_memory(
        lambda: seeding._find_nearest_candidates(normalized_block, candidates)
    )
    dot_products = normalized_block.times(vectors.T)
    assert np.array_equal(nearest, dot_products.argmax(axis=1))
    assert np.allclose(sq_distances, 2 - 2 * dot_products.max(axis=1))
    assert peak_bytes < 2 * normalized_block.values.nbytes


def test_block_construction_has_bounded_memory_per_entry():
    rng, n = np.random.default_rng(0), 600_000
    doc_ids = rng.permutation(n) // 10
    term_ids = rng.integers(-1, 200, size=n)
    values = np.ones(n)
    term_ids[doc_ids == 7] = -1
    block, peak_bytes = measure_peak_memory(
        lambda: Block.of(0, 0, doc_ids, term_ids, values, doc_ids)
    )
    expected_keys, counts = np.unique(
        (doc_ids * 200 + term_ids)[term_ids >= 0], return_counts=True
    )
    actual_keys = block.doc_ids[block.rows] * 200 + block.terms[block.columns]
    assert np.array_equal(np.sort(actual_keys), expected_keys)
    assert np.array_equal(block.values[np.argsort(actual_keys)], counts)
    assert block.n_docs == n // 10 and np.array_equal(block.labels, block.doc_ids)
    assert peak_bytes < 5 * 8 * n
