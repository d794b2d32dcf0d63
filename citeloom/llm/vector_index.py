"""Approximate maximum inner product search with one HNSW graph per shard.

Rows are hash-partitioned into shards of bounded size, and each shard is stored as one row of flat
arrays. A query searches every shard's graph. Candidates are rescored on the original vectors, and
the per-shard top-k results are merged. Each shard tunes its beam width against a brute-force search
to reach the target recall, so recall depends on neither the size nor the difficulty of the dataset.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, desc

from citeloom.llm import vectors
from citeloom.llm.batches import lengths_to_offsets, concat_ranges
from citeloom.llm.small_world import Graph
from citeloom.llm.vectors import Shape, serialise_array, deserialise_array
from citeloom.operators.blocks import as_matrix
from citeloom.operators.ordering import top_k_per_group
from citeloom.storage import stage

_SHARD_SCHEMA = (
    "n_rows long, width int, degree int, beam int, recall double, "
    "links binary, vectors binary, ids binary, id_bounds binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"

# Maximum number of vectors per shard held out to tune the beam width before they are inserted.
_N_TRIAL_QUERIES = 128
_MIN_BEAM_WIDTH = 64
_VALUES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Hnsw:
    """Configuration for building an HNSW index.

    A node has up to ``degree`` links in an upper layer and twice as many in the base layer. Beam
    widths are tuned to reach the target ``recall`` on a query's top ``neighbours`` results. A shard
    holds about ``shard_values`` vector components.
    """

    degree: int = 16
    neighbours: int = 20
    recall: float = 0.95
    shard_values: int = 1 << 22
    seed: int = 0

    def __post_init__(self):
        if self.degree < 2 or not 0 < self.recall <= 1:
            raise ValueError(
                "The degree must be at least 2, and the recall between 0 and 1."
            )

    def index(self, embeddings: DataFrame) -> "VectorIndex":
        """Build an index over the valid rows of ``embeddings``.

        Rows with a null id are skipped, as are vectors that are null, empty or zero, contain a null
        or non-finite component, or do not have the most common dimension. Duplicate rows are
        removed, but different vectors with the same id are separate candidates. Other columns are
        ignored. Empty input gives an index that returns no results.
        """
        valid_df = _filter_valid_embeddings(embeddings)
        shape = Shape.of(valid_df)
        n_shards = shape.n_parts(self.shard_values, vectors.MIN_PARTITIONS)
        # A shard rarely holds more than twice its expected share of a query's nearest neighbours.
        shard_k = -(-2 * self.neighbours // n_shards)

        def build_shard(table: pa.Table) -> dict:
            raw_vectors = as_matrix(table["embedding"], shape.width)
            return self._build(table["vec_id"].to_numpy(), raw_vectors, shard_k)

        shards = vectors.aggregate_by_partition(
            valid_df.filter(shape.fits()), n_shards, build_shard, _SHARD_SCHEMA
        )
        return VectorIndex(stage(shards))

    def _build(self, ids: np.ndarray, raw_vectors: np.ndarray, shard_k: int) -> dict:
        """Build one shard. Duplicate vectors share a node so they cannot crowd out other links."""
        row_bytes = raw_vectors.view(f"V{raw_vectors[0].nbytes}").ravel()
        _, first_indices, inverse = np.unique(
            row_bytes, return_index=True, return_inverse=True
        )
        order = np.random.default_rng(self.seed).permutation(len(first_indices))
        nodes = np.argsort(order)[inverse]
        unique_vectors = raw_vectors[first_indices[order]]

        graph = Graph.over(_max_abs_scale(unique_vectors), self.degree)
        n_indexed = len(unique_vectors) - min(
            _N_TRIAL_QUERIES, len(unique_vectors) // 4
        )
        graph.insert(0, n_indexed)
        beam, recall = self._needed_beam(graph, n_indexed, shard_k)
        graph.insert(n_indexed, len(unique_vectors))
        sizes = {"width": unique_vectors.shape[1], "degree": self.degree, "beam": beam}
        return {
            "n_rows": [len(ids)],
            **{name: pa.array([size], pa.int32()) for name, size in sizes.items()},
            "recall": [recall],
            "links": serialise_array(graph.flat()),
            "vectors": serialise_array(unique_vectors),
            "ids": serialise_array(ids[np.lexsort((ids, nodes))]),
            "id_bounds": serialise_array(lengths_to_offsets(np.bincount(nodes))),
        }

    def _needed_beam(
        self, graph: Graph, n_indexed: int, shard_k: int
    ) -> tuple[int, float]:
        """Widen the beam until held-out queries reach the target recall; return width and recall."""
        holdout = graph.points[n_indexed:]
        beam = _MIN_BEAM_WIDTH
        shard_k = min(shard_k, n_indexed)
        scores = holdout @ graph.points[:n_indexed].T
        is_true_neighbour = (
            scores >= np.partition(scores, -shard_k, axis=1)[:, -shard_k, None]
        )
        while beam < len(graph.points):
            candidates = graph.search(holdout, min(beam, n_indexed))
            hits = np.minimum(
                np.take_along_axis(is_true_neighbour, candidates, axis=1).sum(axis=1),
                shard_k,
            )
            if hits.mean() >= self.recall * shard_k:
                return beam, hits.mean() / shard_k
            beam += beam // 2
        return beam, 1.0


@dataclass(frozen=True)
class VectorIndex:
    """An HNSW index with one row per shard. The ``recall`` column is measured at build time."""

    shards: DataFrame

    def search(
        self, queries: DataFrame, k: int = 20, batch_values: int = 1 << 21
    ) -> DataFrame:
        """Return each query's approximate top ``k`` matches as ``(query_id, rank, vec_id, score)``.

        ``score`` is the inner product of the original vectors in double precision, and ties go to
        the smaller id. A query never matches its own id, and matches all other rows if there are at
        most ``k``. Queries are filtered as in ``Hnsw.index``; queries with the same id share one
        ranking. ``batch_values`` sets the query batch size and does not affect the results.
        """
        max_part, width = (
            self.shards.agg(F.max("part"), F.max("width")).fillna(0).first()
        )
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("embedding") == width
        )
        n_batches = Shape(valid_queries.count(), max(width, k)).n_parts(batch_values)

        def search_batch(shard_rows: Iterator[dict], batch: pa.Table) -> pa.Table:
            query_ids = batch["vec_id"].to_numpy()
            query_vectors = as_matrix(batch["embedding"], width).astype(float)
            top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            for shard in map(_Shard.of, shard_rows):
                top_k = vectors.top_k_per_query(
                    [top_k, *shard.search(query_ids, query_vectors, k)], k
                )
            return pa.table(
                {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
            )

        unique_queries = valid_queries.distinct()
        candidates = vectors.cross_join_in_tiles(
            self.shards,
            max_part + 1,
            unique_queries,
            n_batches,
            search_batch,
            _RESULT_SCHEMA,
        )
        merged = top_k_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return merged.select("query_id", col("place").alias("rank"), "vec_id", "score")

    def save(self, path: str) -> None:
        """Write the index as Parquet to ``path``, which must not already exist."""
        self.shards.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "VectorIndex":
        return cls(spark.read.schema(f"part int, {_SHARD_SCHEMA}").parquet(path))


class _Shard(NamedTuple):
    graph: Graph
    beam: int
    originals: np.ndarray
    ids: np.ndarray  # sorted by node, then by id
    id_bounds: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Shard":
        id_bounds = deserialise_array(row["id_bounds"], np.int64)
        vector_bytes = deserialise_array(row["vectors"], np.uint8)
        node_bytes = vector_bytes.reshape(len(id_bounds) - 1, -1)
        raw_vectors = node_bytes.view(f"f{node_bytes.shape[1] // row['width'].as_py()}")
        links = deserialise_array(row["links"], np.int32)
        graph = Graph.over(_max_abs_scale(raw_vectors), row["degree"].as_py(), links)
        return cls(
            graph,
            row["beam"].as_py(),
            raw_vectors,
            deserialise_array(row["ids"], np.int64),
            id_bounds,
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> Iterator[tuple]:
        """Yield batches of ``(query rows, ids, exact scores)`` with each query's top ``k`` matches."""
        beam = max(self.beam, k + 1)
        width = queries.shape[1]
        batch_size = max(_VALUES_PER_BATCH // (beam * width), 1)
        for start in range(0, len(queries), batch_size):
            batch_ids = query_ids[start : start + batch_size]
            batch = queries[start : start + batch_size]
            rows, nodes = self._leading_nodes(
                batch_ids, _max_abs_scale(batch, axis=1), beam, k
            )
            # cumsum fixes the summation order, so equal vectors get equal scores in every shard.
            scores = np.cumsum(batch[rows] * self.originals[nodes], axis=1)[:, -1]
            counts = np.minimum(
                self.id_bounds[nodes + 1] - self.id_bounds[nodes], k + 1
            )
            rows = rows.repeat(counts)
            ids = self.ids[concat_ranges(self.id_bounds[nodes], counts)]
            is_other_id = ids != batch_ids[rows]
            candidates = (
                start + rows[is_other_id],
                ids[is_other_id],
                scores.repeat(counts)[is_other_id],
            )
            yield vectors.top_k_per_query([candidates], k)

    def _leading_nodes(
        self, query_ids: np.ndarray, queries: np.ndarray, beam: int, k: int
    ):
        """Return each query's top ``k`` nodes, plus any within rounding error of the cutoff."""
        nodes = self.graph.search(queries, beam)
        first_ids = self.ids[self.id_bounds[:-1]]
        last_ids = self.ids[self.id_bounds[1:] - 1]
        is_self_match = (first_ids[nodes] == query_ids[:, None]) & (
            last_ids[nodes] == query_ids[:, None]
        )
        is_candidate = (nodes >= 0) & ~is_self_match
        approx_scores = np.where(
            is_candidate, self.graph.scores(nodes, queries), -np.inf
        )
        tolerance = 2 * queries.shape[1] ** 2 * np.finfo(np.float32).eps
        threshold = np.partition(approx_scores, -k, axis=1)[:, -k, None] - tolerance
        rows, cols = np.nonzero(is_candidate & (approx_scores >= threshold))
        return rows, nodes[rows, cols]


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_nonzero = (array_min(vector) != 0) | (array_max(vector) != 0)
    typed_df = embeddings.select(col("vec_id").cast("long"), vector)
    return typed_df.filter(
        col("vec_id").isNotNull() & vectors.is_finite(vector) & is_nonzero
    )


def _max_abs_scale(values: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale to [-1, 1] and cast to float32. The scaling keeps products from overflowing."""
    return (values / np.abs(values).max(axis=axis, keepdims=True)).astype(np.float32)
