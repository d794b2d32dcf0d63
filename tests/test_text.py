import math
import random
import unicodedata
from collections import Counter, defaultdict
from statistics import mean

import pytest

from citeloom.functions.text import index_terms, scrub, word_tokens
from citeloom.operators import tokens
from citeloom.operators.phrases import Phrases, score_pairs
from citeloom.plans import text as plans
from citeloom.storage import create_local_df, stage
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    collect_dicts,
    find_character_runs,
    table,
    collect_tuples,
    make_words_df,
)


def make_documents_df(spark, texts):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return create_local_df(spark, rows, "doc_id long, tokens array<string>")


def collect_texts(documents) -> list[str]:
    return [" ".join(doc_tokens) for _, doc_tokens in sorted(collect_tuples(documents))]


def make_phrases(spark, *bigrams: str) -> Phrases:
    return Phrases(
        create_local_df(
            spark,
            [bigram.split() for bigram in bigrams],
            "word_a string, word_b string",
        )
    )


def test_scrub_removes_emails_and_apostrophes_and_collapses_whitespace(spark):
    # The email addresses are synthetic test data.
    expected = {
        "Mail a@b.example: Vorn's café": "Mail Vorns café",
        " a\xa0\u2009b\n\tc’ ' d@  e@@f": " a b c’  ",
        "x" * 200_000 + " @": "x" * 200_000 + " ",
        None: "",
    }
    assert evaluate_column_function(spark, scrub, expected) == list(expected.values())


def test_word_tokens_and_index_terms_handle_unicode(spark):
    # Synthetic test data: random mixtures of scripts, combining marks and digits.
    rng = random.Random(0)
    alphabet = "abcÉéøßİǅ𝛼架ﬁДй_ -1²\u0301\u0308한\u1112\u1161\u212bஔ"
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    texts += ["", "ΟΔΟΣ ΣΟΦΟΣ.", "a" * 15, "a" * 16, "𝛼" * 15, "𝛼", "_ab ab_ x-RAY"]

    def reference_tokens(text: str) -> list[str]:
        decomposed = unicodedata.normalize("NFD", text.lower())
        unaccented = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        runs = find_character_runs(unicodedata.normalize("NFC", unaccented), "L")
        return [run for run in runs if 2 <= len(run) <= 15 and run[0] != "_"]

    assert evaluate_column_function(spark, word_tokens, texts) == list(
        map(reference_tokens, texts)
    )
    expected_terms = [
        [run for run in find_character_runs(text.lower(), "LN") if len(run) > 1]
        for text in texts
    ]
    assert evaluate_column_function(spark, index_terms, texts) == expected_terms


def test_stop_word_removal_preserves_order_and_duplicates(spark, either_path):
    documents = make_documents_df(spark, ["bb of aa bb it's", "of the", ""])
    stop_words = tokens.StopWords(
        make_words_df(spark, "of", "of", "the", "it's", "\\", "BB")
    )
    assert collect_texts(stop_words.remove_from(documents)) == ["bb aa bb", "", ""]
    assert (
        collect_texts(tokens.StopWords(make_words_df(spark)).remove_from(documents))[1]
        == "of the"
    )


def test_bigram_counts_include_overlaps_but_do_not_span_titles(spark, either_path):
    scores = score_pairs(
        make_documents_df(spark, ["aa aa aa", "bb", "aa bb", ""]), 1, threshold=0
    )
    assert collect_tuples(scores) == [("aa", "aa", 4, 4, 2, (2 - 1) * 4 / 16)]


def test_phrases_merge_left_to_right_without_overlap(spark, either_path):
    expected = {
        "aa bb cc bb cc": "aa_bb cc bb_cc",
        "dd dd dd": "dd_dd dd",
        "aa": "aa",
        "": "",
        "dd " * 100_001: "dd_dd " * 50_000 + "dd",
    }
    merged = make_phrases(spark, "aa bb", "bb cc", "dd dd").merge(
        make_documents_df(spark, expected)
    )
    assert collect_texts(merged) == list(expected.values())


def test_tfidf_transform_applies_saved_model_to_new_titles(spark, data_dir):
    idf = {
        term: value
        for term, _, value in collect_tuples(plans.tfidf_vocabulary(spark, data_dir))
    }
    expected = []
    for path, line_no, _, _, title in collect_tuples(
        plans.labelled_dir_scan(spark, data_dir)
    ):
        counts = Counter(
            term for term in find_character_runs(title.lower(), "LN") if term in idf
        )
        l2_norm = math.hypot(*(n * idf[term] for term, n in counts.items()))
        expected += [
            (path, line_no, term, n * idf[term] / l2_norm) for term, n in counts.items()
        ]
    assert_same_rows(plans.tfidf_transform(spark, data_dir), expected)


def test_pos_tagger_is_accurate_on_held_out_titles(spark, data_dir):
    result = collect_dicts(plans.contextual_lemmas(spark, data_dir))
    rows_by_key = {(row["doc_id"], row["held_out"]): row for row in result}
    train_tag_counts = defaultdict(Counter)
    predictions = []
    for title in table(data_dir, "tagged_titles"):
        words = [word for word in title["words"] or [] if word["token"] is not None]
        if title["split"] != "test":
            for word in words:
                train_tag_counts[word["token"]].update(
                    [word["pos"]] if word["pos"] else []
                )
            continue
        row = rows_by_key.pop((title["title_id"], True))
        lemmas = iter(row["lemmas"])
        for word, tag in zip(words, row["tags"], strict=True):
            predictions.append(
                (word, tag, next(lemmas) if tag in tokens.CONTENT_TAGS else None)
            )
    article_tokens = [(row["doc_id"], row["tokens"]) for row in rows_by_key.values()]
    assert_same_rows(plans.title_tokens(spark, data_dir), article_tokens)

    assert mean(tag == word["pos"] for word, tag, _ in predictions if word["pos"]) > 0.9
    assert (
        mean(lemma == w["lemma"] for w, _, lemma in predictions if lemma and w["lemma"])
        > 0.95
    )
    ambiguous = [
        (w, tag)
        for w, tag, _ in predictions
        if w["pos"] and len(train_tag_counts[w["token"]]) > 1
    ]
    most_frequent_tag = {
        token: counts.most_common(1)[0][0]
        for token, counts in train_tag_counts.items()
        if counts
    }
    baseline_errors = sum(
        most_frequent_tag[word["token"]] != word["pos"] for word, _ in ambiguous
    )
    assert sum(tag != word["pos"] for word, tag in ambiguous) < 0.5 * baseline_errors
