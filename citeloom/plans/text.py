"""Queries that turn titles into corpora, tokens, phrases, lemmas and TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, count, lit, size

from citeloom.functions.text import scrub
from citeloom.operators import corpus, preparation, tokens
from citeloom.operators.phrases import Phrases, score_pairs
from citeloom.operators.tfidf import TfidfModel, with_terms
from citeloom.plans import inputs
from citeloom.sources.tables import read_table
from citeloom.sources.title_folders import read_title_folders, write_title_folders
from citeloom.storage import new_scratch_path, stage


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty title that has a publication type, with that type and its label."""
    return corpus.with_labels(corpus.documents(read_table(spark, data_dir, "articles")))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publication type in the corpus with its document count and label index."""
    documents_df = corpus.documents(read_table(spark, data_dir, "articles"))
    counts_df = stage(documents_df.groupBy("category").agg(count("*").alias("n_docs")))
    return corpus.with_labels(counts_df)


def category_titles(
    spark: SparkSession, data_dir: str, category: str = "Research Paper"
) -> DataFrame:
    """Return the titles with the given publication type."""
    documents_df = corpus.documents(read_table(spark, data_dir, "articles"))
    return documents_df.filter(col("category") == category).drop("category")


def category_title_folders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the titles to one directory per publication type and read them back."""
    titles_path = f"{output_dir or new_scratch_path(spark, 'corpus')}/titles"
    write_title_folders(
        corpus.documents(read_table(spark, data_dir, "articles")), titles_path
    )
    return read_title_folders(spark, titles_path)


def labelled_dir_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one labelled title per line from text files stored in category directories."""
    lines_df = inputs.load_title_lines(spark, data_dir)
    return corpus.with_labels(lines_df).select(
        "file_path", "line_no", "category", "label", "title"
    )


def scrub_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove email addresses, line breaks and apostrophes from titles."""
    scrubbed_col = scrub(col("article_title")).alias("scrubbed")
    return read_table(spark, data_dir, "articles").select("doc_id", scrubbed_col)


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles into lowercase words with accents stripped."""
    return tokens.tokenize(inputs.articles(spark, data_dir))


def _transform_with_removed_count(
    tokens_df: DataFrame, transform, count_col: str
) -> DataFrame:
    result_df = transform(tokens_df.withColumn(count_col, size("tokens")))
    return result_df.select(
        "doc_id", "tokens", (col(count_col) - size("tokens")).alias(count_col)
    )


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the topic stop words from each title and count the removed tokens."""
    stop_words = tokens.StopWords(inputs.load_topic_stop_words(spark, data_dir))
    return _transform_with_removed_count(
        title_tokens(spark, data_dir), stop_words.remove_from, "n_removed"
    )


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that qualify as phrases, with their counts and collocation scores."""
    return score_pairs(title_tokens(spark, data_dir))


def merge_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bigram phrase into a single token and count the merges per title."""
    tokens_df = stage(title_tokens(spark, data_dir))
    merge_bigrams = Phrases.fit(tokens_df).merge
    return _transform_with_removed_count(
        tokens.repartition_by_document(tokens_df), merge_bigrams, "n_merges"
    )


def trigram_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect phrases of up to four words by rescoring token pairs after merging bigrams."""
    return score_pairs(merge_phrases(spark, data_dir))


def lemmatize_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lemmas of each title's content words, using a lexicon lookup."""
    tokens_df = tokens.repartition_by_document(title_tokens(spark, data_dir))
    lemmas_df = tokens.lemmatize(tokens_df, inputs.load_lexicon(spark, data_dir))
    return lemmas_df.withColumnRenamed("tokens", "lemmas")


def contextual_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tagger on annotated titles, then POS-tag and lemmatize article titles in context.

    Annotated titles in the test split are also tagged, and flagged as ``held_out`` for evaluation.
    """
    test_df = (
        read_table(spark, data_dir, "tagged_titles")
        .filter(inputs.IS_TEST_TITLE)
        .select(
            col("title_id").alias("doc_id"),
            lit(True).alias("held_out"),
            coalesce(array_compact("words.token"), array()).alias("tokens"),
        )
    )
    titles_df = title_tokens(spark, data_dir).withColumn("held_out", lit(False))
    return inputs.train_tagger(spark, data_dir).annotate(
        stage(test_df.unionByName(titles_df))
    )


def preprocess_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess titles for topic modelling: remove stop words, merge phrases and lemmatize."""
    return preparation.prepare_titles(
        inputs.articles(spark, data_dir),
        inputs.load_topic_stop_words(spark, data_dir),
        inputs.load_lexicon(spark, data_dir),
    )


def build_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term in the preprocessed titles with a stable ID and its frequencies."""
    # Without a shuffle, one task holds both partial and final aggregates, so halve its input rows.
    titles_df = tokens.stage_documents(preprocess_titles(spark, data_dir), split=2)
    return preparation.build_dictionary(preparation.term_counts(titles_df))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term counts of each preprocessed title, keyed by dictionary term ID."""
    counts_df = stage(preparation.term_counts(preprocess_titles(spark, data_dir)))
    return preparation.bag_of_words(counts_df, preparation.build_dictionary(counts_df))


def _load_documents_with_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_terms(inputs.documents(spark, data_dir).drop("category"))


def tfidf_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a TF-IDF model on the title corpus, save it and return the saved vocabulary."""
    vocabulary_path = f"{output_dir or new_scratch_path(spark, 'tfidf')}/vocabulary"
    stop_words_df = inputs.load_tfidf_stop_words(spark, data_dir)
    return TfidfModel.fit(
        _load_documents_with_terms(spark, data_dir), stop_words_df, vocabulary_path
    ).vocabulary


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an L2-normalized TF-IDF vector for each title in the corpus."""
    terms_df = _load_documents_with_terms(spark, data_dir)
    return TfidfModel.fit(
        terms_df, inputs.load_tfidf_stop_words(spark, data_dir)
    ).transform(terms_df)


def tfidf_transform(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved TF-IDF model to the text corpus, fitting a model only if none is saved."""
    model = inputs.load_or_fit_tfidf(
        spark, data_dir, output_dir or new_scratch_path(spark, "tfidf")
    )
    return model.transform(
        with_terms(inputs.load_title_lines(spark, data_dir).drop("category"))
    )
