"""Queries that fit LDA topic models on titles and embed topic mixtures in 2D."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from citeloom.functions.dates import leading_year
from citeloom.jobs import topic_map
from citeloom.jobs.topic_map import LearnedTopics, has_saved_topics, infer_mixtures
from citeloom.operators import mixtures, pca, scores, tsne
from citeloom.operators.lda import N_TOPICS, Lda
from citeloom.operators.neighbours import neighbour_rows
from citeloom.operators.preparation import (
    Preparation,
    TopicVocabulary,
    build_dictionary,
    term_counts,
)
from citeloom.operators.tokens import tokenize
from citeloom.plans import inputs
from citeloom.sources.tables import read_table, stream_table
from citeloom.storage import new_scratch_path, scratch_scope, stage
from citeloom.streaming.models import TopicUpdates

N_NEIGHBOURS = 90


def _load_language_resources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.load_topic_stop_words(spark, data_dir), inputs.load_lexicon(
        spark, data_dir
    )


def _fit_topic_model(spark: SparkSession, data_dir: str) -> LearnedTopics:
    return LearnedTopics.fit(
        inputs.articles(spark, data_dir), *_load_language_resources(spark, data_dir)
    )


def _stage_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = inputs.load_title_lines(spark, data_dir).withColumnRenamed(
        "title", "article_title"
    )
    return stage(lines_df.withColumn("doc_id", monotonically_increasing_id()))


def _load_confident_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return mixtures.confident(read_table(spark, data_dir, "topic_mixes"))


def _load_mixture_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_confident_mixtures(spark, data_dir)
        .select("mix_id", "weights")
        .toDF("id", "vector")
    )


def lda_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ten-topic LDA model on the titles, save it and return its topic-term weights."""
    model_path = f"{output_dir or new_scratch_path(spark, 'lda')}/model"
    return _fit_topic_model(spark, data_dir).save(model_path).topics()


def topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each preprocessed title's mixture over the ten topics."""
    return _fit_topic_model(spark, data_dir).mixtures().drop("n_tokens")


def word_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely topic for each term within each preprocessed title."""
    return _fit_topic_model(spark, data_dir).word_topics()


def lda_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute perplexity after each training pass, using the streamed titles as a held-out set."""
    test_df = read_table(spark, data_dir, "article_stream", spread=True)
    train_df = inputs.articles(spark, data_dir)
    return topic_map.perplexity_by_pass(
        train_df, test_df, *_load_language_resources(spark, data_dir)
    )


def contextual_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each title's words, tags, lemmas, terms and topic mixture, using a saved tagger.

    The tagger provides the lemmas and is trained only if none is saved.
    """
    tagger = inputs.load_or_train_tagger(
        spark, data_dir, output_dir or new_scratch_path(spark, "tagging")
    )
    tokens_df = stage(tokenize(inputs.articles(spark, data_dir)))
    preprocessor = Preparation.fit(
        tokens_df, *_load_language_resources(spark, data_dir), tagger
    )
    lda = Lda()
    titles_df = stage(preprocessor.transform(tokens_df))
    counts_df = stage(term_counts(titles_df))
    doc_term_matrix = TopicVocabulary(preprocessor, build_dictionary(counts_df)).matrix(
        counts_df
    )
    return titles_df.join(
        lda.mixtures(lda.fit(doc_term_matrix)).drop("n_tokens"), "doc_id", "left"
    )


def topic_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most probable terms per topic, to help label the topics."""
    return scores.leading_terms(
        _fit_topic_model(spark, data_dir).model().topics(), "topic"
    )


def new_title_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer topic mixtures for the text corpus, fitting a model only if none is saved."""
    model_path = f"{output_dir or new_scratch_path(spark, 'lda')}/model"
    if not has_saved_topics(spark, model_path):
        _fit_topic_model(spark, data_dir).save(model_path)
    titles_df = _stage_new_titles(spark, data_dir)
    mixtures_df = mixtures.with_dominant_topic(infer_mixtures(titles_df, model_path))
    return titles_df.join(mixtures_df, "doc_id").select(
        "file_path", "line_no", "weights", "topic"
    )


def new_title_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project text corpus titles onto the saved topic map and find their nearest neighbours on it.

    The map is built from the articles only if ``output_dir`` does not contain a complete one.
    """
    map_dir = output_dir or new_scratch_path(spark, "topic-map")
    if not topic_map.has_saved_map(spark, map_dir):
        with scratch_scope(spark):
            topic_map.save_map(_fit_topic_model(spark, data_dir), map_dir)
    titles_df = _stage_new_titles(spark, data_dir)
    lines_df = titles_df.select("doc_id", "file_path", "line_no")
    return lines_df.join(topic_map.place_titles(titles_df, map_dir), "doc_id").drop(
        "doc_id"
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in each topic's weight by publication year."""
    year_col = leading_year(col("pubmed_pub_date")).alias("year")
    years_df = (
        read_table(spark, data_dir, "articles").select("doc_id", year_col).dropna()
    )
    return mixtures.trends(
        topic_weights(spark, data_dir).join(years_df, "doc_id"), "year"
    )


def stream_lda_update(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a ten-topic LDA model per one-minute batch of titles and return its term weights.

    Phrases are fitted once, on the article table. Vocabulary and topics come only from the stream.
    """
    base_dir = output_dir or new_scratch_path(spark, "topic-updates")
    preprocessor_path = f"{base_dir}/preparation"
    if not Preparation.is_saved(spark, preprocessor_path):
        tokens_df = stage(tokenize(inputs.articles(spark, data_dir)))
        Preparation.fit(tokens_df, *_load_language_resources(spark, data_dir)).save(
            preprocessor_path
        )
    job = TopicUpdates(spark, base_dir, Preparation.load(spark, preprocessor_path))
    job.catch_up(stream_table(spark, data_dir, "article_stream", spread=True))
    return job.model().topics()


def dominant_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant topic and its weight for each mixture above the confidence threshold."""
    return _load_confident_mixtures(spark, data_dir).select("mix_id", "topic", "weight")


def topic_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 90 nearest neighbours of each high-confidence mixture."""
    neighbours_df = neighbour_rows(
        _load_mixture_vectors(spark, data_dir), N_TOPICS, N_NEIGHBOURS
    )
    return neighbours_df.toDF("mix_id", "place", "neighbour_id", "distance")


def tsne_affinities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the affinities (neighbour probabilities) between mixtures used as t-SNE input."""
    return tsne.affinities(_load_mixture_vectors(spark, data_dir), N_TOPICS)


def pca_topic_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the high-confidence mixtures onto their first two principal components."""
    projected_df = pca.project_dense(
        _load_confident_mixtures(spark, data_dir), "weights", N_TOPICS
    )
    return projected_df.select("mix_id", "topic", "x", "y")


def tsne_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the high-confidence mixtures in 2D with t-SNE."""
    embedding_df = tsne.Tsne().layout(
        _load_confident_mixtures(spark, data_dir), "mix_id", "weights", N_TOPICS
    )
    return embedding_df.select("mix_id", "topic", "x", "y")
