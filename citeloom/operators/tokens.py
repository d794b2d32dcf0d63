"""Tokenization, stop word removal and lemmatization for ``(doc_id, tokens)`` DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from citeloom.functions.text import is_non_empty, scrub, word_tokens
from citeloom.limits import get_shuffle_partitions
from citeloom.operators.joins import Lookup, collect_distinct_if_small, isin_large_list
from citeloom.storage import stage_bucketed

# Part-of-speech tags of content words, which convey a title's subject.
CONTENT_TAGS = ("NOUN", "ADJ", "VERB", "ADV")


def repartition_by_document(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Partition by document, so that exploding and regrouping tokens needs no further shuffle."""
    return documents.repartition(get_shuffle_partitions(documents.sparkSession), *keys)


def stage_documents(documents: DataFrame, split: int = 1) -> DataFrame:
    """Stage the output of ``repartition_by_document`` in buckets, so readers avoid a shuffle.

    Spark loses partitioning information after a Python function or a plain ``stage``.
    """
    return stage_bucketed(
        documents, "doc_id", get_shuffle_partitions(documents.sparkSession), split
    )


def tokenize(articles: DataFrame) -> DataFrame:
    """Clean each article's title and split it into word tokens."""
    cleaned_df = articles.select("doc_id", scrub(col("article_title")).alias("text"))
    return cleaned_df.select("doc_id", word_tokens(col("text")).alias("tokens"))


def select_stop_words(stop_words: DataFrame, list_name: str) -> DataFrame:
    """Return the ``word`` column of the given list from a ``(word, list_name)`` table."""
    return stop_words.filter(col("list_name") == list_name).select("word")


def pair_with_next_token(tokens: Column) -> Column:
    """Pair each ``token`` with the ``next`` one, which is null for the last token."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    return arrays_zip(tokens.alias("token"), next_tokens.alias("next"))


def replace_tokens(
    documents: DataFrame, lookup: Lookup, replacement: Column
) -> DataFrame:
    """Replace each ``token`` with an expression over its row in ``lookup``; null drops the token.

    Token order is preserved, and documents left with no tokens are retained.
    """
    keys = [name for name in documents.columns if name != "tokens"]
    exploded_tokens = posexplode_outer("tokens").alias("pos", "token")
    tokens_df = lookup.ready(documents).select(*keys, exploded_tokens)
    indexed_token = when(
        replacement.isNotNull(), struct("pos", replacement.alias("token"))
    )
    ordered_tokens = sort_array(collect_list(indexed_token))["token"]
    return (
        lookup.join(tokens_df, "left")
        .groupBy(*keys)
        .agg(ordered_tokens.alias("tokens"))
    )


class StopWords:
    """A stop word list, inlined in the query plan as a hash set if small and joined otherwise."""

    def __init__(self, words: DataFrame):
        self.words = words
        self._inline = collect_distinct_if_small(words)

    def remove_from(self, documents: DataFrame) -> DataFrame:
        if self._inline is not None:
            filtered_tokens = F.filter(
                "tokens", lambda token: ~isin_large_list(token, self._inline)
            )
            return documents.withColumn("tokens", filtered_tokens)
        lookup_df = (
            self.words.toDF("token").distinct().withColumn("is_stop_word", lit(True))
        )
        replacement = when(col("is_stop_word").isNull(), col("token"))
        return replace_tokens(documents, Lookup(lookup_df, "token"), replacement)


def lemmatize(
    documents: DataFrame, lexicon: DataFrame, content_tags: Sequence[str] = CONTENT_TAGS
) -> DataFrame:
    """Lemmatize tokens using a ``(token, lemma, pos)`` lexicon and drop non-content words.

    Tokens missing from the lexicon are left unchanged.
    """
    lemma = when(is_non_empty(col("lemma")), col("lemma")).otherwise(col("token"))
    is_content = coalesce(col("pos").isin(*content_tags), lit(False))
    lookup_df = lexicon.select(
        "token", lemma.alias("lemma"), is_content.alias("is_content")
    )
    replacement = when(col("is_content").isNull(), col("token")).when(
        col("is_content"), col("lemma")
    )
    return replace_tokens(documents, Lookup(lookup_df, "token"), replacement)
