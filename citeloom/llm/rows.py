"""Keys for identifying and ordering rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from citeloom.operators.joins import Lookup


def row_key() -> Column:
    """Build a non-null join key shared only by rows with the same id and text.

    The key sorts by ``doc_id``, nulls last. It is cast to the type it has after being stored,
    because joining on mismatched types would reshuffle rows that are already co-partitioned.
    """
    key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    return key.cast("struct<anonymous boolean, doc_id long, text_hash long>")


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Return ``key`` and ``row``, a struct that nests all input columns to avoid name collisions."""
    return documents.select(row_key().alias("key"), struct("*").alias("row"))


def anti_join_keys(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose ``row_key`` is in ``keys``. Texts are shuffled only if ``keys`` is large."""
    if Lookup(keys, "key").is_small:
        keys = broadcast(keys)
    return to_keyed_rows(documents).join(keys, "key", "left_anti").select("row.*")
