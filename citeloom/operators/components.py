"""Connected components for graphs of any size and depth.

Each task contracts the edges in its partition into stars rooted at their smallest nodes. Between
contractions, path compression repoints every edge to the parent of its smaller endpoint, halving
the tree depth (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge
count never grows, and after the first contraction a node has at most one edge to a smaller node
per partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, greatest, least, posexplode

from citeloom.limits import LINKS_PER_TASK
from citeloom.operators.joins import Lookup
from citeloom.storage import DoubleBufferedStage, scratch_scope, stage


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    ``edges`` must have two columns of the same numeric or string type. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (edges[name] for name in edges.columns)
    stage_buffer = DoubleBufferedStage(edges.sparkSession)
    forest = stage_buffer.stage(
        edges.filter(src != dst).select(
            greatest(src, dst).alias("node"), least(src, dst).alias("root")
        )
    )
    n_partitions = 1 + forest.count() // LINKS_PER_TASK.of(edges.sparkSession)
    forest = stage_buffer.stage(_contract_locally(forest.repartition(n_partitions)))
    while not _is_star_forest(forest):
        with scratch_scope(edges.sparkSession):
            forest = stage_buffer.stage(
                _contract_locally(
                    _compress_paths(forest).repartition(n_partitions, "node")
                )
            )
    return forest


def local_component_roots(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Compute ``component_roots`` for in-memory edges."""
    endpoints = pa.concat_arrays([src, dst])
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_root_idx), "root": nodes.take(roots[non_root_idx])}
    )


def _contract_locally(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered := list(batches):
            yield local_component_roots(*pa.concat_batches(buffered).columns)

    return edges.mapInArrow(contract_partition, edges.schema)


def _compress_paths(forest: DataFrame) -> DataFrame:
    parents = stage(forest.groupBy("node").agg(F.min("root")).toDF("root", "parent"))
    with_parents = Lookup(parents, "root").join(forest, "left")
    return with_parents.select("node", coalesce("parent", "root").alias("root"))


def _is_star_forest(forest: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = forest.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").count() == 0
