"""Join utilities for skewed keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle.
Nearly every join in this library has an aggregate on one side (degrees, document frequencies,
word counts), so hot keys are salted explicitly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from citeloom.limits import BROADCAST_BYTES, INLINE_VALUES, ROWS_PER_SALT
from citeloom.storage import create_local_df, stage

SALT_COL = "_salt"
_N_SALTS_COL = "_n_salts"
_KEY_HASH_COL = "_key_hash"

# Hot keys are collected to the driver and broadcast, at 12 bytes per key. A key excluded by this
# limit accounts for less than 1 / _MAX_HOT_KEYS of the rows and is left unsalted.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 1 << 20
_SAMPLED_ROWS_PER_SALT = 100
_ROW_OVERHEAD_BYTES = 32
# Beyond this many keys, the query planning cost outweighs the savings from predicate pushdown.
_MAX_PUSHDOWN_KEYS = 500


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, with the number of salt buckets for each.

    Salting affects only partitioning, never results. If there are no hot keys, ``table`` is None
    and no salting is added to the query plan.
    """

    keys: Sequence[str]
    table: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys from a sample, at the cost of one scan and a minimal shuffle."""
        spark = df.sparkSession
        sampled_per_salt = min(_SAMPLED_ROWS_PER_SALT, ROWS_PER_SALT.of(spark))
        hot_key_counts = (
            df.select(*keys)
            .sample(sampled_per_salt / ROWS_PER_SALT.of(spark), seed=0)
            .groupBy(xxhash64(*keys))
            .count()
            .filter(col("count") > sampled_per_salt)
            .orderBy(desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        salt_counts = [
            (key_hash, min(-(-n // sampled_per_salt), _MAX_SALTS))
            for key_hash, n in hot_key_counts
        ]
        schema = f"{_KEY_HASH_COL} long, {_N_SALTS_COL} int"
        return cls(
            keys, create_local_df(spark, salt_counts, schema) if salt_counts else None
        )

    @property
    def salted_keys(self) -> list[str]:
        """The grouping or join keys to use after ``scatter`` and ``replicate``."""
        return list(self.keys) if self.table is None else [*self.keys, SALT_COL]

    def scatter(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add a 1-based salt to hot-key rows, hashing ``by`` so task retries are deterministic."""
        if self.table is None:
            return df
        salt = coalesce(pmod(xxhash64(*by), col(_N_SALTS_COL)) + 1, lit(0)).cast("int")
        return self._match(df, "left").select(*df.columns, salt.alias(SALT_COL))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if self.table is None:
            return df
        salts = coalesce(sequence(lit(1), _N_SALTS_COL), array(lit(0)))
        return self._match(df, "left").select(
            *df.columns, explode(salts).alias(SALT_COL)
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return only the rows that have a hot key."""
        if self.table is None:
            return df.limit(0)
        return self._match(df, "left_semi").drop(_KEY_HASH_COL)

    def join(self, df: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted inner, left, semi or anti join that spreads hot keys across tasks."""
        salted = self.scatter(df, df.columns)
        return salted.join(self.replicate(table), self.salted_keys, how).drop(SALT_COL)

    def _match(self, df: DataFrame, how: str) -> DataFrame:
        hashed = df.withColumn(_KEY_HASH_COL, xxhash64(*self.keys))
        return hashed.join(broadcast(self.table), _KEY_HASH_COL, how)


def salted_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with salting to avoid skew. Detecting hot keys requires an extra scan of ``df``."""
    return HotKeys.of(df, keys).join(df, table, how)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        size = word_size + octet_length(value)
    elif isinstance(data_type, ArrayType):
        size = aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    else:
        return word_size
    return coalesce(size, word_size)


class Lookup:
    """A keyed lookup table that chooses its join strategy by size.

    The size is estimated once. A small table is broadcast to avoid a shuffle; a large one uses a
    salted shuffle join. Pass a stored or staged table, since it is read repeatedly.
    """

    def __init__(self, table: DataFrame, *keys: str):
        self.table = table
        self.keys = list(keys)

    @cached_property
    def is_small(self) -> bool:
        column_sizes = (
            _estimate_size_bytes(col(field.name), field.dataType)
            for field in self.table.schema
        )
        (size,) = self.table.agg(
            F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES)))
        ).first()
        return (size or 0) <= BROADCAST_BYTES.of(self.table.sparkSession)

    def renamed(self, column_mapping: dict[str, str]) -> "Lookup":
        """Return a lookup with renamed columns, reusing the size estimate."""
        lookup = Lookup(
            self.table.withColumnsRenamed(column_mapping),
            *(column_mapping.get(k, k) for k in self.keys),
        )
        lookup.is_small = self.is_small
        return lookup

    def narrowed(self, columns: Sequence[str], *keys: str) -> "Lookup":
        """Project to ``columns`` with new join keys, re-estimating size only for a large table."""
        lookup = Lookup(self.table.selectExpr(*columns), *keys)
        lookup.is_small = self.is_small or lookup.is_small
        return lookup

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how)

    def ready(self, df: DataFrame) -> DataFrame:
        """Stage an expensive DataFrame if ``join`` would otherwise compute it twice."""
        return df if self.is_small else stage(df)


def collect_distinct_if_small(df: DataFrame) -> list | None:
    """Collect a single column's sorted distinct values, or return None if too many to inline."""
    limit = INLINE_VALUES.of(df.sparkSession)
    head = df.dropna().take(limit + 1)
    return sorted({value for (value,) in head}) if len(head) <= limit else None


def isin_large_list(column: Column, values: Sequence[str]) -> Column:
    """Like ``isin``, but pass the values to the JVM in a single call instead of one per value."""
    return Column(column._jc.isInCollection(list(values)))


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large stored table to the keys in ``keys_df``, using predicate pushdown.

    A short key list is pushed down as an IN filter. For a long list, only the min/max range is
    pushed down, followed by a semi join.
    """
    distinct_keys = keys_df.select(key).distinct()
    values = collect_distinct_if_small(distinct_keys)
    if values is not None and len(values) <= _MAX_PUSHDOWN_KEYS:
        return table.filter(isin_large_list(col(key), values))
    min_key, max_key = (
        (values[0], values[-1])
        if values
        else distinct_keys.agg(F.min(key), F.max(key)).first()
    )
    in_range = table.filter(col(key).between(lit(min_key), lit(max_key)))
    return Lookup(distinct_keys, key).join(in_range, "left_semi").select(*table.columns)
