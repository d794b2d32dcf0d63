"""Build labelled title corpora from the article table or from text files in category folders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    element_at,
    make_valid_utf8,
    posexplode,
    size,
    split,
)

from citeloom.functions.text import is_non_empty
from citeloom.operators.joins import Lookup, collect_distinct_if_small
from citeloom.operators.ordering import add_row_index
from citeloom.storage import create_local_df


def filter_complete_articles(articles: DataFrame) -> DataFrame:
    """Return the articles that have both a publication type and a title."""
    return articles.filter(
        is_non_empty(col("pub_types")) & is_non_empty(col("article_title"))
    )


def documents(articles: DataFrame) -> DataFrame:
    """Return the complete articles as ``(doc_id, title, category)``."""
    return filter_complete_articles(articles).select(
        "doc_id",
        col("article_title").alias("title"),
        col("pub_types").alias("category"),
    )


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``label``, the index of ``category`` among all categories sorted by code point."""
    categories = df.select("category").distinct()
    category_values = collect_distinct_if_small(categories)
    if category_values is not None:
        labels = create_local_df(
            df.sparkSession,
            list(enumerate(category_values)),
            "label int, category string",
        )
        labelled = df.join(broadcast(labels), "category")
    else:
        labelled = Lookup(
            add_row_index(categories, ["category"], "label"), "category"
        ).join(df)
    return labelled.select(*df.columns, col("label").cast("int"))


def explode_lines_with_category(files: DataFrame) -> DataFrame:
    """Explode ``(file_path, content)`` into ``(file_path, line_no, category, title)`` rows.

    The category is the name of the file's parent folder. Empty lines, marker files and checksum
    files are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    segments = split("file_path", "/")
    text = make_valid_utf8(col("content").cast("string"))
    lines = (
        files.filter((size(segments) > 1) & ~element_at(segments, -1).rlike("^[_.]"))
        .select(
            "file_path", element_at(segments, -2).alias("category"), text.alias("text")
        )
        .select("file_path", "category", posexplode(split("text", r"\r?\n|\r\z")))
    )
    return lines.filter(col("col") != "").select(
        "file_path",
        (col("pos") + 1).alias("line_no"),
        "category",
        col("col").alias("title"),
    )
