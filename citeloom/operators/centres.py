"""Cluster centres in term space, ``(cluster, term, weight)``, and nearest-centre assignment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    lit,
    signum,
    transform,
    when,
)

from citeloom.operators.joins import Lookup
from citeloom.storage import save_table, stage

# Squared distances within this tolerance of each other are ties; those below it count as zero.
_TOLERANCE = 1e-9
# Sentinel term that matches every document. Real terms are never empty, so it cannot collide.
_ANY_DOCUMENT_TERM = ""


def mean_vectors(vectors: DataFrame, group_col: str) -> DataFrame:
    """Return the mean and ``n_docs`` per ``group_col`` for vectors built with ``keep_empty``.

    Like the input vectors, each centre has a row with a null term, so zero centres are preserved.
    """
    sums = stage(
        vectors.groupBy(col(group_col).alias("cluster"), "term").agg(
            F.sum("weight").alias("total"), count("*").alias("n")
        )
    )
    sizes = sums.filter(col("term").isNull()).select(
        "cluster", col("n").alias("n_docs")
    )
    weight = (col("total") / col("n_docs")).alias("weight")
    return (
        Lookup(sizes, "cluster").join(sums).select("cluster", "term", weight, "n_docs")
    )


def assign_and_project(
    vectors: DataFrame, centres: DataFrame, components: DataFrame, k: int
) -> DataFrame:
    """Assign vectors built with ``keep_empty`` to ``k`` centres and project to 2D, in one join.

    Adds ``n_terms``, the nearest ``cluster`` (the smallest on ties), its ``sq_distance``, and the
    coordinates ``x``, ``y``, ``centre_x`` and ``centre_y`` along the saved ``components``.
    """

    def dot(left: str, right: str) -> Column:
        return coalesce(F.sum(col(left) * col(right)), lit(0.0))

    centre_cols = [f"centre_{cluster}" for cluster in range(k)]
    by_term = centres.groupBy("term").pivot("cluster", list(range(k))).sum("weight")
    model = stage(components.join(by_term.toDF("term", *centre_cols), "term", "full"))
    agg_exprs = (
        array(dot(name, name), dot(name, "loading_x"), dot(name, "loading_y"))
        for name in ["mean", *centre_cols]
    )
    (_, origin_x, origin_y), *centre_stats = model.agg(*agg_exprs).first()
    sq_norms, centre_xs, centre_ys = map(list, zip(*centre_stats))

    keys = [
        name for name in vectors.columns if name not in ("term", "term_id", "weight")
    ]
    sq_distances = (
        dot("weight", "weight") + sq_norm - 2 * dot("weight", name)
        for name, sq_norm in zip(centre_cols, sq_norms)
    )
    term_lookup = Lookup(model, "term")
    distances_df = (
        term_lookup.join(term_lookup.ready(vectors), "left")
        .groupBy(*keys)
        .agg(
            count("weight").cast("int").alias("n_terms"),
            array(*sq_distances).alias("gaps"),
            (dot("weight", "loading_x") - origin_x).alias("x"),
            (dot("weight", "loading_y") - origin_y).alias("y"),
        )
    )
    min_sq_distance = array_min("gaps")
    is_nearest = transform(
        "gaps", lambda sq_distance: sq_distance <= min_sq_distance + _TOLERANCE
    )
    cluster = col("cluster")
    nearest_cluster = array_position(is_nearest, True).cast("int") - 1
    return distances_df.withColumn("cluster", nearest_cluster).select(
        *keys,
        "n_terms",
        cluster,
        when(min_sq_distance < _TOLERANCE, 0.0)
        .otherwise(min_sq_distance)
        .alias("sq_distance"),
        "x",
        "y",
        (lit(centre_xs)[cluster] - origin_x).alias("centre_x"),
        (lit(centre_ys)[cluster] - origin_y).alias("centre_y"),
    )


class CentreIndex:
    """An inverted index from terms to centres, to find a title's nearest centre without a full scan.

    The squared distance is ``|x|^2 + |c|^2 - 2 dot(x, c)``. Only centres that share a term with a
    title have a non-zero dot product; of the rest, only those with the smallest norm can be nearest.
    The index therefore stores each term's centres, plus the minimum-norm centres under a sentinel
    term that matches every title.
    """

    def __init__(self, postings: DataFrame):
        self._postings = Lookup(postings, "term")

    @classmethod
    def of(cls, centres: DataFrame, path: str | None = None) -> "CentreIndex":
        """Index non-negative centres. If ``path`` is given, save the index there for ``load``."""
        weight = coalesce("weight", lit(0.0))
        sq_norms = stage(
            centres.groupBy("cluster").agg(F.sum(weight * weight).alias("sq_length"))
        )
        min_sq_norm = sq_norms.agg(F.min("sq_length")).scalar()
        min_norm_centres = (
            sq_norms.filter(col("sq_length") <= min_sq_norm + _TOLERANCE)
            .groupBy("sq_length")
            .agg(F.min("cluster").alias("cluster"))
            .withColumns({"term": lit(_ANY_DOCUMENT_TERM), "entry": lit(0.0)})
        )
        entries = centres.filter(weight > 0).select(
            "cluster", "term", weight.alias("entry")
        )
        postings = (
            Lookup(sq_norms, "cluster").join(entries).unionByName(min_norm_centres)
        )
        return cls(save_table(postings, path) if path else stage(postings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CentreIndex":
        return cls(spark.read.parquet(path))

    def nearest(self, vectors: DataFrame) -> DataFrame:
        """Return the nearest ``cluster`` and its ``sq_distance`` for each vector.

        Expects unit or zero vectors built with ``keep_empty``. Ties go to the smallest cluster id.
        """
        keys = [
            name
            for name in vectors.columns
            if name not in ("term", "term_id", "weight")
        ]
        vectors = self._postings.ready(vectors)
        dot_product = coalesce(F.sum(col("weight") * col("entry")), lit(0.0))
        candidates = (
            self._postings.join(vectors.fillna(_ANY_DOCUMENT_TERM, "term"), "left")
            .groupBy(*keys, "cluster")
            .agg(
                (F.max("sq_length") - 2 * dot_product).alias("gap"),
                count("weight").alias("shared"),
            )
        )
        doc_window = Window.partitionBy(*keys)
        doc_sq_norm = signum(F.max("shared").over(doc_window))
        min_sq_distance = F.min("distance")
        return (
            candidates.withColumns(
                {
                    "least": F.min("gap").over(doc_window),
                    "distance": doc_sq_norm + col("gap"),
                }
            )
            .filter(col("gap") <= col("least") + _TOLERANCE)
            .groupBy(*keys)
            .agg(
                F.min("cluster").alias("cluster"),
                when(min_sq_distance < _TOLERANCE, 0.0)
                .otherwise(min_sq_distance)
                .alias("sq_distance"),
            )
        )
