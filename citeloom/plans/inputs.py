"""Input tables and models shared by several query modules."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import corpus
from citeloom.operators.tagger import ContextTagger
from citeloom.operators.tfidf import TfidfModel, count_vocabulary, with_terms
from citeloom.operators.tokens import select_stop_words
from citeloom.sources.tables import read_table
from citeloom.storage import load_or_compute

IS_TEST_TITLE = "split <=> 'test'"


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread=True)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.documents(articles(spark, data_dir))


def load_labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.with_labels(documents(spark, data_dir))


def load_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.explode_lines_with_category(
        read_table(spark, data_dir, "title_files")
    )


def load_tfidf_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_stop_words(read_table(spark, data_dir, "stop_words"), "tfidf")


def load_topic_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_stop_words(read_table(spark, data_dir, "stop_words"), "topic")


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def train_tagger(spark: SparkSession, data_dir: str) -> ContextTagger:
    """Train a part-of-speech tagger on the annotated titles, excluding the test split."""
    train_df = read_table(spark, data_dir, "tagged_titles").filter(
        f"NOT {IS_TEST_TITLE}"
    )
    return ContextTagger.fit(train_df, load_lexicon(spark, data_dir))


def load_or_train_tagger(
    spark: SparkSession, data_dir: str, model_dir: str
) -> ContextTagger:
    """Load the tagger from ``model_dir``, training and saving it first if missing or incomplete."""
    if not ContextTagger.is_saved(spark, f"{model_dir}/tagger"):
        train_tagger(spark, data_dir).save(f"{model_dir}/tagger")
    return ContextTagger.load(spark, f"{model_dir}/tagger")


def load_or_fit_tfidf(spark: SparkSession, data_dir: str, model_dir: str) -> TfidfModel:
    """Load the TF-IDF model from ``model_dir``, or fit it on articles if missing or incomplete."""

    def fit_vocabulary() -> DataFrame:
        terms_df = with_terms(documents(spark, data_dir))
        return count_vocabulary(terms_df, load_tfidf_stop_words(spark, data_dir))

    return TfidfModel(load_or_compute(spark, f"{model_dir}/vocabulary", fit_vocabulary))
