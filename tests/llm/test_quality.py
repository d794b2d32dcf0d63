import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.errors import AnalysisException

from citeloom.llm import logistic, queries
from citeloom.llm.quality import (
    QualityModel,
    Thresholds,
    features,
    compute_text_metrics,
)
from citeloom.llm.sampling import bounded_sample
from citeloom.storage import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    generate_text,
    encode_utf8,
    with_conflicting_columns,
)
from tests.llm.plain_ngrams import reference_bucket_counts
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_dicts,
    table,
    collect_tuples,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int, text string"


def reference_quality_metrics(text) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text := text or "")
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + i
        for start, window in enumerate(windows)
        if counts[window] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_classification(text, model: QualityModel) -> tuple:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", encode_utf8(text).lower())
    indexed_words = (pair for _, run in groupby(words) for pair in enumerate(run))
    symbols = [
        run_offset or xxhash.xxh3_64_intdigest(word)
        for run_offset, word in indexed_words
    ]
    char_ngrams = reference_bucket_counts(list(map(ord, text or "")), (3, 6), 19)
    indices = [
        *reference_bucket_counts(symbols, (1, 2), 19),
        *(2**19 + bucket for bucket in char_ngrams),
    ]
    values = np.ones(len(indices))
    values[len(indices) - len(char_ngrams) :] = 30 * np.sqrt(
        np.divide([*char_ngrams.values()], char_ngrams.total())
    )
    classifiers = (model.classifiers[name] for name in ("quality", "toxic"))
    odds = np.exp(
        [
            classifier.weights[indices] @ values + classifier.bias
            for classifier in classifiers
        ]
    )
    p_quality, p_toxic = (odds / (1 + odds)).tolist()
    return (
        not reference_quality_metrics(text)[-1] and p_quality >= 0.5 >= p_toxic,
        p_quality,
        p_toxic,
    )


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def model(spark, large_dir) -> QualityModel:
    labels_df = queries.read_input(spark, large_dir, "labels").filter("doc_id % 4 != 0")
    return QualityModel.fit(
        queries.read_input(spark, large_dir, "documents"), labels_df
    )


def test_computes_metrics_for_short_text():
    assert compute_text_metrics(
        encode_utf8("é <b>\n \n \né <b>\né <b>\r\n" + "a " * 9)
    ) == (15, 21, 6, 1, 9)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir, model):
    held_out_df = queries.read_documents(spark, large_dir).filter("doc_id % 4 = 0")
    report = {row["doc_id"]: row for row in collect_dicts(model.report(held_out_df))}
    labels = [row for row in table(large_dir, "labels") if row["doc_id"] in report]
    labelled_rows = [report[row["doc_id"]] | row for row in labels]
    for name in ("quality", "toxic"):
        y_true, y_prob = np.array(
            [(row[name], row[f"p_{name}"]) for row in labelled_rows]
        ).T
        assert (y_prob[y_true == 1] > 0.5).mean() > 0.9
        assert (y_prob[y_true == 0] < 0.5).mean() > 0.9
        assert abs(y_prob.mean() - y_true.mean()) < 0.02
    clean_rows = [
        row
        for row in labelled_rows
        if row["quality"] and not (row["toxic"] or row["base_failed"])
    ]
    assert np.mean([row["kept"] for row in clean_rows]) > 0.99


def test_calibration_recovers_true_parameters_and_ignores_anticorrelated_scores():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000) * 10
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(-(0.2 * scores - 1)))
    assert logistic.calibrate(scores, labels) == pytest.approx((0.2, -1), rel=0.07)
    assert logistic.calibrate(-scores, labels)[0] == 0


def test_learns_small_subgroup_of_minority_class():
    # Feature 1 is set in 40 positive rows, feature 2 in only 4 others, and feature 0 in all rows.
    feature_indices = [[0, 1]] * 40 + [[0, 2]] * 4 + [[0]] * 300
    rows = [
        (np.array(indices), np.ones(len(indices), np.float32))
        for indices in feature_indices
    ]
    model = logistic.fit(logistic.Columns.of(rows, 3), np.arange(len(rows)) < 44)
    assert model.probability(rows[0]) > 0.9
    assert model.probability(rows[40]) > 10 * model.probability(rows[-1])


def test_fit_minimizes_loss_with_many_features():
    # Each of 700 features is set in four positive rows; another 300 are noise across all rows.
    rng = np.random.default_rng(0)
    labels = np.arange(5_600) < 2_800
    dense = np.hstack(
        [np.eye(1_400, 700).repeat(4, axis=0), rng.random((5_600, 300)) < 0.02]
    )
    inputs = logistic.Columns.of(
        [(np.flatnonzero(row), row[row > 0]) for row in dense], 1_000
    )
    weights, bias, _ = logistic.fit_logistic_regression(
        inputs, labels, np.ones(len(labels), bool)
    )
    assert (weights[:700] > 0).all()
    residuals = 1 / (1 + np.exp(-dense @ weights - bias)) - labels
    gradient = (
        residuals @ dense + logistic.RIDGE * weights + logistic.LASSO * np.sign(weights)
    )
    assert (np.abs(gradient) < 0.05 + logistic.LASSO * (weights == 0)).all()
    assert abs(residuals.sum()) < 0.05


@pytest.mark.parametrize("n_junk", [1, 2, 4])
def test_learns_class_from_few_examples(n_junk):
    # The junk text is synthetic.
    texts = [
        generate_text(n, 60) + " $$$ win now" * 9 * (n < n_junk or n == 99)
        for n in range(100)
    ]
    rows = [features(encode_utf8(text)) for text in texts]
    model = logistic.fit(logistic.Columns.of(rows[:40], 2**20), np.arange(40) >= n_junk)
    assert model.probability(rows[99]) < 0.5 < model.probability(rows[98])


def test_probabilities_and_filter_decisions_match_reference(spark, model, stored_rows):
    texts = [text for _, text in EDGE_CASE_ROWS + stored_rows[:150]]
    report_df = model.report(make_corpus_df(spark, enumerate(texts)))
    actual = sorted(
        collect_tuples(report_df.select("doc_id", "kept", "p_quality", "p_toxic"))
    )
    for (_, *prediction), text in zip(actual, texts, strict=True):
        assert prediction == pytest.approx(
            reference_classification(text, model), abs=1e-5
        )


def test_probability_thresholds_are_inclusive(spark):
    zero_classifier = logistic.Classifier(np.zeros(2**20, np.float32), 0.0)
    model = QualityModel({"quality": zero_classifier, "toxic": zero_classifier})
    rows = [(1, generate_text(1, 30))]
    cases = (
        Thresholds(),
        Thresholds(min_quality=0.5 + 1e-12),
        Thresholds(max_toxicity=0.5 - 1e-12),
    )
    assert [
        model.drop_rejected(make_corpus_df(spark, rows), thresholds).count()
        for thresholds in cases
    ] == [1, 0, 0]


def test_edge_case_rows_are_scored_independently_without_shuffle(odd_corpus, model):
    report_df = model.report(odd_corpus)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(report_df.drop("kept", "p_quality", "p_toxic"), expected)
    for row in collect_dicts(report_df):
        meets_thresholds = row["p_quality"] >= 0.5 and row["p_toxic"] <= 0.5
        assert row["kept"] == (meets_thresholds and not row["base_failed"])
    assert "Exchange" not in get_physical_plan(report_df)


def test_permissive_thresholds_apply_only_base_rules(odd_corpus, model):
    filtered_df = model.drop_rejected(
        odd_corpus, Thresholds(min_quality=0, max_toxicity=1)
    )
    assert_same_rows(
        filtered_df,
        with_conflicting_columns(
            row for row in EDGE_CASE_ROWS if not reference_quality_metrics(row[1])[-1]
        ),
    )


@pytest.mark.parametrize(
    "labels", [[], [(4, 1, None), (4, 1, 1), (None, 0, 0), (0, 0, 0), (77, 0, 0)]]
)
def test_single_class_labels_warn_and_apply_only_base_rules(spark, odd_corpus, labels):
    labels_df = create_local_df(spark, [(*row, "") for row in labels], LABEL_SCHEMA)
    with pytest.warns(UserWarning, match="needs both values"):
        untrained_model = QualityModel.fit(odd_corpus, labels_df)
    for row in collect_dicts(untrained_model.report(odd_corpus)):
        assert (row["kept"], row["p_quality"]) == (not row["base_failed"], None)


def test_conflicting_labels_give_probability_one_half(spark, odd_corpus):
    fitted_model = QualityModel.fit(
        odd_corpus, create_local_df(spark, [(4, 1, 0, ""), (4, 0, 1, "")], LABEL_SCHEMA)
    )
    assert {row[-2:] for row in collect_tuples(fitted_model.report(odd_corpus))} == {
        (0.5, 0.5)
    }


def test_save_and_load_preserves_predictions(spark, odd_corpus, model, tmp_path):
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        QualityModel({}).save(spark, model_dir)
    loaded_model = QualityModel.load(spark, model_dir)
    assert_same_rows(
        loaded_model.report(odd_corpus), collect_tuples(model.report(odd_corpus))
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    df = make_corpus_df(spark, [(n, generate_text(n, 5)) for n in range(3000)]).select(
        "doc_id", "text"
    )
    sample = collect_tuples(bounded_sample(df, [], 1000, 10**6))
    assert len(sample) == 1000
    assert_same_rows(bounded_sample(df.repartition(3), [], 1000, 10**6), sample)
    byte_limited_sample = collect_tuples(bounded_sample(df, [], 1000, 5000))
    assert (
        4000 < sum(len(encode_utf8(text)) for _, text, _ in byte_limited_sample) <= 5000
    )


def test_sample_skips_oversized_texts_and_continues(spark):
    texts = [generate_text(n, 3) for n in range(900)] + [
        str(n) * 99_990 for n in range(5)
    ]
    df = make_corpus_df(spark, enumerate(texts)).select("doc_id", "text")
    assert_same_rows(
        bounded_sample(df, [], 1000, 100_000).select("doc_id"), zip(range(900))
    )


def test_empty_corpus_returns_no_rows(empty_corpus, model):
    assert (
        model.report(empty_corpus).collect()
        == model.drop_rejected(empty_corpus).collect()
        == []
    )


def test_query_computes_metrics_for_every_document(spark, data_dir, stored_rows):
    result_df = queries.quality_verdicts(spark, data_dir).drop(
        "kept", "p_quality", "p_toxic"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in stored_rows],
    )
