import tracemalloc
import zlib

import numpy as np
import pytest
import regex
from pyspark.errors import AnalysisException

from citeloom.llm import language, ngrams, queries
from citeloom.llm.language import LanguageModel
from citeloom.storage import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, generate_text
from tests.llm.plain_ngrams import reference_bucket_counts
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    collect_dicts,
    table,
    collect_tuples,
)

LATIN = "abdefghijklmnoprstuvwz"
TO_CYRILLIC = str.maketrans(LATIN, "абдефгхийклмнопрстувшз")
TO_SHIFTED_LATIN = str.maketrans(LATIN, LATIN[7:] + LATIN[:7])
# Synthetic texts covering control characters, isolated combining marks, special lowercase mappings
# and a first letter that appears far into the text.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "12 \u0301",
    "a",
    "\0a\x1fb\0",
    "İ ΟΔΟΣ 𝛼🙂架",
    "ab, " * 500,
    "1 " * 200 + "é",
]


def make_labelled_df(spark, rows):
    schema = "lang string, text string, lot string"
    return create_local_df(spark, [(*row, "extra") for row in rows], schema)


@pytest.fixture(scope="module")
def examples(spark):
    """Training data for two synthetic languages, with ``aa`` written in two scripts."""
    rows = [("aa", generate_text(n, 40)) for n in range(30)]
    rows += [("aa", generate_text(n, 40).translate(TO_CYRILLIC)) for n in range(30)]
    rows += [
        ("bb", generate_text(n, 40).translate(TO_SHIFTED_LATIN)) for n in range(30)
    ]
    rows += [rows[0], (None, "no label"), ("cc", None), ("cc", "12 + 34")]
    return make_labelled_df(spark, rows)


@pytest.fixture(scope="module")
def model(examples) -> LanguageModel:
    return LanguageModel.fit(examples)


def collect_predictions(spark, model, texts) -> list[dict]:
    rows = collect_dicts(model.predict(make_corpus_df(spark, enumerate(texts))))
    return sorted(rows, key=lambda row: row["doc_id"])


def reference_ngram_counts(text: str) -> np.ndarray:
    words = regex.findall(r"[\p{L}\p{M}]+", text.lower().replace("ς", "σ"))
    counts = reference_bucket_counts(
        list(map(ord, f" {' '.join(words)} ")), (1, 2, 3), 16
    )
    return np.bincount(list(counts), list(counts.values()), 2**16)


@pytest.mark.parametrize("chunk_bytes", [3, ngrams.CHUNK_BYTES])
def test_ngram_counts_match_reference_on_edge_cases(monkeypatch, chunk_bytes):
    monkeypatch.setattr(ngrams, "CHUNK_BYTES", chunk_bytes)
    char_classes = language._kinds()
    for text in EDGE_CASE_TEXTS:
        expected = reference_ngram_counts(text) * any(map(str.isalpha, text))
        buckets, counts = language._count_ngrams(text.encode(), char_classes)
        assert buckets.tolist() == np.flatnonzero(expected).tolist()
        assert counts.tolist() == expected[buckets].tolist()
        chunks = language._iter_normalised_chunks(text.encode(), char_classes)
        assert set(ngrams.occupied_buckets(chunks, (1, 2, 3), 16)) == set(buckets)


def test_document_frequency_counts_each_text_once(spark):
    texts = [*EDGE_CASE_TEXTS, "a", "first " + "ab, " * ngrams.CHUNK_BYTES + "last"]
    rows = [("aa", text) for text in [*texts, None]] + [(None, "no label")]
    train_counts = [
        reference_ngram_counts(text) for text in texts if any(map(str.isalpha, text))
    ]
    idf = 1 + np.log(
        (1 + len(train_counts)) / (1 + np.count_nonzero(train_counts, axis=0))
    )
    assert np.array_equal(
        LanguageModel.fit(make_labelled_df(spark, rows)).idf, idf.astype(np.float32)
    )


def test_has_letter_detects_letters_at_any_position(spark):
    texts = [*EDGE_CASE_TEXTS, "1 " * 200, *("🙂" * n + "𝛼" for n in range(70))]
    expected = [any(map(str.isalpha, text)) for text in texts]
    assert evaluate_column_function(spark, language._has_letter, [*texts, None]) == [
        *expected,
        None,
    ]


def test_ngram_counting_has_bounded_peak_memory():
    text = generate_text(0, 5_000).encode()
    char_classes = language._kinds()
    tracemalloc.start()
    language._count_ngrams(text, char_classes)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    hash_bytes = 8 * len(language._NGRAM_ORDERS) * len(text)
    assert peak < 4 * hash_bytes


def test_predictions_scores_and_rejections_match_reference(spark, examples, model):
    train_counts = [
        reference_ngram_counts(text)
        for lang, text, _ in collect_tuples(examples)
        if lang in ("aa", "bb")
    ]
    idf = 1 + np.log(
        (1 + len(train_counts)) / (1 + np.count_nonzero(train_counts, axis=0))
    )
    languages, _, centroids, baseline_similarities = zip(
        *sorted(collect_tuples(model.centroids))
    )
    texts = [
        generate_text(n, n * n).translate(char_map)
        for n in (1, 4, 40)
        for char_map in ({}, TO_CYRILLIC, TO_SHIFTED_LATIN)
    ]
    texts += ["ΑΛΛΗΣ γλώσσας ba " * 9, "It's 12 o'clock, e\u0301h?"]
    for text, row in zip(texts, collect_predictions(spark, model, texts), strict=True):
        counts = reference_ngram_counts(text)
        tfidf = (1 + np.log(np.maximum(counts, 1))) * idf * (counts > 0)
        similarities = np.array(centroids) @ tfidf / np.linalg.norm(tfidf)
        nearest = similarities.argmax()
        size_bin = int(np.count_nonzero(counts)).bit_length()
        assert row["nearest_lang"] == languages[nearest]
        assert row["similarity"] == pytest.approx(similarities[nearest], abs=1e-5)
        assert row["rejected"] == (
            similarities[nearest] < 0.5 * baseline_similarities[nearest][size_bin]
        )


def test_fits_separate_centroids_per_script(spark, examples, model):
    text = generate_text(999, 80)
    texts = [
        text,
        text.translate(TO_CYRILLIC),
        text.translate(TO_SHIFTED_LATIN).upper(),
    ]
    predictions = collect_predictions(spark, model, texts)
    assert [row["lang"] for row in predictions] == ["aa", "aa", "bb"]
    # A single centroid for two scripts with disjoint alphabets divides the similarity by sqrt(2).
    single_centroid_predictions = collect_predictions(
        spark, LanguageModel.fit(examples, centroids_per_language=1), texts[:2]
    )
    for per_script, shared in zip(predictions, single_centroid_predictions):
        assert per_script["similarity"] == pytest.approx(
            2**0.5 * shared["similarity"], rel=0.05
        )


def test_rejects_unknown_languages_but_not_short_texts(spark, model):
    unknown, short = collect_predictions(
        spark, model, ["αυτό είναι άλλη γλώσσα ba " * 9, "bake dimo"]
    )
    assert (unknown["lang"], unknown["rejected"]) == ("und", True)
    assert unknown["nearest_lang"] in ("aa", "bb")
    assert (short["lang"], short["rejected"]) == ("aa", False)


def test_texts_without_letters_are_undetermined(spark, model):
    for row in collect_predictions(spark, model, [None, "", " \n", "12 ½ _ 🙂 \u0301"]):
        assert (row["lang"], row["nearest_lang"], row["similarity"]) == (
            "und",
            "und",
            0,
        )


def test_edge_case_predictions_depend_only_on_text_after_save_and_load(
    spark, model, odd_corpus, tmp_path
):
    predictions = collect_predictions(
        spark, model, [text for _, text in EDGE_CASE_ROWS]
    )
    assert all(0 <= row["similarity"] <= 1 for row in predictions)
    model.save(str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(str(tmp_path))
    expected = [
        (row | {"doc_id": doc_id}).values()
        for row, (doc_id, _) in zip(predictions, EDGE_CASE_ROWS)
    ]
    assert_same_rows(
        LanguageModel.load(spark, str(tmp_path)).predict(odd_corpus), expected
    )


def test_breaks_ties_by_language_order(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert collect_predictions(spark, tied_model, ["same words"])[0]["lang"] == "a"


def test_handles_empty_corpus_or_training_set(spark, model, empty_corpus):
    assert model.predict(empty_corpus).collect() == []
    empty_model = LanguageModel.fit(make_labelled_df(spark, []))
    assert collect_tuples(
        empty_model.predict(make_corpus_df(spark, [(1, "text")]))
    ) == [(1, "und", "und", 0, True)]


def test_query_predicts_languages_of_held_out_documents(spark, data_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in table(data_dir, "documents")}
    rows = collect_dicts(queries.predicted_languages(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(true_langs)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out])
        > 0.95
    )
