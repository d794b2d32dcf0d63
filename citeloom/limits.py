"""Size thresholds used to select execution strategies.

Each can be overridden per session with ``spark.conf.set(limit.key, value)``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables measured above this size use a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = Limit("citeloom.broadcastBytes", 64 << 20)

# Skewed keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SALT = Limit("citeloom.rowsPerSalt", 50_000)

# Maximum number of values to inline in a query plan as literals instead of using a join.
INLINE_VALUES = Limit("citeloom.inlineValues", 5_000)

# Per-term model weights above this size stay distributed as a table.
MODEL_BYTES = Limit("citeloom.modelBytes", 256 << 20)

# Document-term matrices with more entries than this aggregate weights on executors, not the driver.
COLLECTED_ENTRIES = Limit("citeloom.collectedEntries", 2_000_000)

# Matrices with more terms than this also aggregate on executors, regardless of document count.
COLLECTED_TERMS = Limit("citeloom.collectedTerms", 250_000)

# Number of non-zero entries per block of a document-term matrix.
BLOCK_ENTRIES = Limit("citeloom.blockEntries", 1_000_000)

# Number of vectors per cell in a neighbour search or t-SNE layout, regardless of dataset size.
CELL_POINTS = Limit("citeloom.cellPoints", 4_096)

# In a neighbour search, queries that probe one cell are split across tasks above this total size.
VISITOR_BYTES = Limit("citeloom.visitorBytes", 16 << 20)

# Levels of the t-SNE repulsion grid with more tiles than this stay distributed.
BROADCAST_TILES = Limit("citeloom.broadcastTiles", 4_096)

# Maximum length of a reference list for which a co-citation search counts all pairs.
SHORT_LIST = Limit("citeloom.shortList", 500)

# Papers in more short lists than this have co-citations counted by a shuffle, not in one task.
TASK_CITERS = Limit("citeloom.taskCiters", 10_000)

# Maximum comparisons for long reference lists in a co-citation search. Never affects results.
CIRCLE_PAIRS = Limit("citeloom.circlePairs", 10**13)

# Tile size for long reference lists: a task compares this many groups (circles) with as many others.
TILE_CIRCLES = Limit("citeloom.tileCircles", 4_096)

# Number of edges that one task reduces when computing connected components.
LINKS_PER_TASK = Limit("citeloom.linksPerTask", 1_000_000)

# Maximum number of distinct points that one CURE task accepts. Never affects results.
CURE_POINTS = Limit("citeloom.curePoints", 2_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which must not be coalesced by data size."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)
