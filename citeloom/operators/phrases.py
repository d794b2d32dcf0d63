"""Phrase (collocation) detection: adjacent words that co-occur far more often than by chance.

Uses the score from Mikolov et al. (2013), scaled by the number of distinct unigrams and bigrams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from citeloom.operators.joins import Lookup
from citeloom.operators.tokens import pair_with_next_token
from citeloom.storage import stage

MIN_COUNT = 5
THRESHOLD = 100.0

# Control characters that never appear in a token. ``_JOINT`` separates the words of a phrase and
# ``_GAP`` separates all other tokens.
_JOINT, _GAP = "\x1e", "\x1f"


def score_pairs(
    documents_df: DataFrame, min_count: int = MIN_COUNT, threshold: float = THRESHOLD
) -> DataFrame:
    """Return bigrams scoring above ``threshold``: ``(word_a, word_b, n_a, n_b, n_pair, score)``.

    Unigrams and bigrams are counted in one aggregation. Only those seen more than ``min_count``
    times can qualify, which keeps the long tail out of the joins.
    """
    if threshold < 0:
        raise ValueError("The phrase threshold must not be negative.")
    token_pairs_df = documents_df.select(inline(pair_with_next_token(col("tokens"))))
    null_word = lit(None).cast("string")
    next_words = when(col("next").isNull(), array(null_word)).otherwise(
        array(null_word, "next")
    )
    counts_df = stage(
        token_pairs_df.select(
            col("token").alias("word_a"), explode(next_words).alias("word_b")
        )
        .groupBy("word_a", "word_b")
        .agg(count("*").alias("n"))
    )
    frequent_df = counts_df.filter(col("n") > min_count)
    bigrams_df = frequent_df.filter(col("word_b").isNotNull()).withColumnRenamed(
        "n", "n_pair"
    )
    unigrams_df = frequent_df.filter(col("word_b").isNull()).select(
        "word_a", col("n").alias("n_a")
    )
    lookup_a = Lookup(unigrams_df, "word_a")
    lookup_b = lookup_a.renamed({"word_a": "word_b", "n_a": "n_b"})
    count_product = col("n_a").cast("double") * col("n_b")
    score = (col("n_pair") - min_count) * float(counts_df.count()) / count_product
    return (
        lookup_b.join(lookup_a.join(bigrams_df))
        .select("word_a", "word_b", "n_a", "n_b", "n_pair", score.alias("score"))
        .filter(col("score") > threshold)
    )


class Phrases:
    """A phrase model that merges learned ``(word_a, word_b)`` bigrams into single tokens."""

    def __init__(self, pairs_df: DataFrame):
        self.pairs = pairs_df
        lookup_df = pairs_df.select("word_a", "word_b", lit(True).alias("is_phrase"))
        self._lookup = Lookup(lookup_df, "word_a", "word_b")

    @classmethod
    def fit(
        cls,
        documents_df: DataFrame,
        min_count: int = MIN_COUNT,
        threshold: float = THRESHOLD,
    ) -> "Phrases":
        return cls(stage(score_pairs(documents_df, min_count, threshold)))

    def merge(self, documents_df: DataFrame) -> DataFrame:
        """Concatenate the words of each phrase with ``_``, left to right and without overlap.

        A join finds the candidate start positions. Only those rows, plus one that carries the
        token array, are regrouped. A single regex replacement then resolves overlaps: each match
        consumes the next token and its trailing delimiter. This is linear in document length,
        whereas folding over an array would copy it at every step.
        """
        group_cols = [name for name in documents_df.columns if name != "tokens"]
        is_first = coalesce("pos", lit(0)) == 0
        token_pairs_df = (
            self._lookup.ready(documents_df)
            .select(
                *group_cols, "tokens", posexplode_outer("tokens").alias("pos", "word_a")
            )
            .withColumn("word_b", get("tokens", col("pos") + 1))
            .withColumn("tokens", when(is_first, col("tokens")))
        )
        is_phrase_start = col("is_phrase").isNotNull()
        grouped_df = (
            self._lookup.join(token_pairs_df, "left")
            .filter(is_first | is_phrase_start)
            .groupBy(*group_cols)
            .agg(
                # Avoid ``first``, which copies the array again for every later row in the group.
                flatten(collect_list("tokens")).alias("tokens"),
                sort_array(collect_list(when(is_phrase_start, col("pos") + 1))).alias(
                    "joints"
                ),
            )
        )
        return grouped_df.select(
            *group_cols,
            _merge_token_pairs(col("tokens"), col("joints")).alias("tokens"),
        )


def _merge_token_pairs(tokens: Column, positions: Column) -> Column:
    """Merge tokens at ``positions`` (one-based, ascending) with the next, skipping overlaps."""

    def build_delimiters(position: Column, index: Column) -> Column:
        n_gaps = position - coalesce(get(positions, index - 1), lit(0)) - 1
        return array_append(array_repeat(lit(_GAP), n_gaps), _JOINT)

    delimiters = flatten(transform(positions, build_delimiters))
    delimited = zip_with(
        tokens, delimiters, lambda token, sep: concat(token, coalesce(sep, lit(_GAP)))
    )
    text = array_join(delimited, "")
    merged_text = regexp_replace(text, f"{_JOINT}([^{_JOINT}{_GAP}]*+).", f"_$1{_GAP}")
    return when(
        size(positions) > 0, array_remove(split(merged_text, _GAP), "")
    ).otherwise(tokens)
