"""Hard negative mining: find rows of another label that score close to an anchor's positives.

Vectors are quantised to integers, so scores are exact and the result matches a brute-force search.
Rows are stored in blocks with their ``bit_codes``. Anchor batches are cross joined with all blocks
twice, first for positives and then for negatives. In each pass, the codes bound every candidate's
score, and exact dot products are computed only for candidates that the bounds cannot prune.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    desc,
    floor,
    lit,
    sort_array,
    struct,
)

from citeloom.llm import vectors
from citeloom.llm.batches import lengths_to_offsets
from citeloom.llm.bit_codes import Codes, random_rotation_matrix
from citeloom.llm.vectors import Shape, serialise_array, deserialise_array
from citeloom.operators.blocks import as_matrix, iter_value_slices
from citeloom.operators.ordering import top_k_per_group
from citeloom.storage import stage

# Upper bound on scores, so that multiplying a score by 100 cannot overflow 64 bits.
_MAX_SCORE = 1 << 56
_CANDIDATE_SCHEMA = (
    "anchor_id long, positive struct<id long, score long>, vec_id long, score long"
)
# Number of top-estimated candidates scored first, to tighten the pruning threshold for the rest.
_PILOT_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class HardNegativeMiner:
    """Hard negative miner and its search parameters.

    Each component ``x`` is quantised to ``floor(scale * x)``. A negative must score between
    ``min_percent`` and ``max_percent`` of its positive's score, inclusive; anything higher is too
    likely to be mislabelled. A row block or anchor batch holds about ``block_values`` values. That
    size and the rotation ``seed`` affect performance only, never the result.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256.0
    block_values: int = 1 << 21
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.min_percent <= self.max_percent <= 100:
            raise ValueError("The percentages must ascend from 0 to 100.")
        if min(self.positives, self.negatives) < 1:
            raise ValueError("At least one positive and one negative are needed.")

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Find hard negatives for each anchor's top positives (other rows with the same ``label``).

        Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
        ``negative_score``. Results are ranked by descending score, with ties broken by the smaller
        id. A pair without a negative produces no rows, and neither does empty input.

        Rows with a null id or label are ignored, as are vectors that are null or empty, contain a
        null or non-finite component, or differ from the most common dimension. Exact duplicates
        count once. Distinct rows sharing an id are separate candidates but are never paired with
        each other, and the first in sort order is the anchor. Other columns are used only by
        ``is_anchor``. Raises ``OverflowError`` if a norm is too large for exact 64-bit scores.
        """
        valid_df = embeddings.filter(vectors.is_finite(col("embedding")))
        valid_df = valid_df.filter(col("vec_id").isNotNull() & col("label").isNotNull())
        shape = Shape.of(valid_df)
        columns = col("vec_id").cast("long"), "label", "embedding"
        anchor_rows = valid_df.filter(shape.fits() & is_anchor).select(*columns)
        anchors = stage(
            top_k_per_group(anchor_rows, ["vec_id"], ["label", "embedding"], 1).drop(
                "place"
            )
        )
        n_blocks = shape.n_parts(self.block_values, vectors.MIN_PARTITIONS)
        n_batches = Shape(anchors.count(), shape.width).n_parts(self.block_values)
        blocks = stage(
            self._encode(
                valid_df.filter(shape.fits()).select(*columns), shape, n_blocks
            )
        )

        def find_top_k_per_band(
            queries: DataFrame, same_label: bool, k: int
        ) -> DataFrame:
            def search_tile(block_rows: Iterator[dict], batch: pa.Table) -> pa.Table:
                return self._search(block_rows, batch, shape.width, same_label, k)

            candidates = vectors.cross_join_in_tiles(
                blocks, n_blocks, queries, n_batches, search_tile, _CANDIDATE_SCHEMA
            )
            order_by = [desc("score"), "vec_id"]
            return top_k_per_group(candidates, ["anchor_id", "positive"], order_by, k)

        unbounded_band = _score_band(lit(None), lit(-_MAX_SCORE), lit(_MAX_SCORE))
        positive_queries = anchors.withColumn("bands", F.array(unbounded_band))
        bands = stage(
            self._bands(find_top_k_per_band(positive_queries, True, self.positives))
        )
        return find_top_k_per_band(
            anchors.join(bands, "vec_id"), False, self.negatives
        ).select(
            "anchor_id",
            col("positive.id").alias("positive_id"),
            col("place").alias("rank"),
            col("vec_id").alias("negative_id"),
            col("positive.score").alias("positive_score"),
            col("score").alias("negative_score"),
        )

    def _bands(self, positives: DataFrame) -> DataFrame:
        """Collect, per anchor, the integer score range allowed for each positive's negatives."""

        def percent_of_score(percent: int) -> Column:
            return (col("score") * percent).cast("decimal(20, 0)") / 100

        bounds = ceil(percent_of_score(self.min_percent)), floor(
            percent_of_score(self.max_percent)
        )
        bands = sort_array(collect_set(_score_band(struct("vec_id", "score"), *bounds)))
        return positives.groupBy("anchor_id").agg(bands).toDF("vec_id", "bands")

    def _integers(self, table: pa.Table, width: int) -> np.ndarray:
        """Quantise the embeddings, using the smallest integer dtype that fits."""
        quantised = np.floor(
            self.scale * as_matrix(table["embedding"], width).astype(float)
        )
        if np.einsum("nd,nd->n", quantised, quantised).max(initial=0) >= _MAX_SCORE:
            raise OverflowError(
                "A vector is too long for exact scores; use a smaller scale."
            )
        return quantised.astype(
            np.min_scalar_type(-1 - int(np.abs(quantised).max(initial=0)))
        )

    def _encode(self, df: DataFrame, shape: Shape, n_blocks: int) -> DataFrame:
        def encode_block(table: pa.Table) -> dict:
            quantised = self._integers(table, shape.width)
            codes = Codes.of(quantised @ random_rotation_matrix(shape.width, self.seed))
            labels = table["label"].combine_chunks()
            arrays = {
                "ids": table["vec_id"].to_numpy(),
                "integers": quantised,
                **codes._asdict(),
            }
            serialised = {
                name: serialise_array(array) for name, array in arrays.items()
            }
            return {
                "labels": pa.ListArray.from_arrays([0, len(labels)], labels),
                **serialised,
            }

        binary_fields = ", ".join(
            f"{name} binary" for name in ("ids", "integers", *Codes._fields)
        )
        label_type = df.schema["label"].dataType.simpleString()
        return vectors.aggregate_by_partition(
            df, n_blocks, encode_block, f"labels array<{label_type}>, {binary_fields}"
        )

    def _search(
        self,
        block_rows: Iterator[dict],
        batch: pa.Table,
        width: int,
        same_label: bool,
        k: int,
    ) -> pa.Table:
        """Return the top ``k`` rows of the given blocks per score band of each anchor in a batch."""
        anchor_ids = batch["vec_id"].to_numpy()
        anchors = self._integers(batch, width)
        rotated = anchors @ random_rotation_matrix(width, self.seed)
        bands = pc.list_flatten(batch["bands"])
        bounds = np.column_stack(
            [pc.struct_field(bands, name) for name in ("low", "high")]
        )
        band_offsets = lengths_to_offsets(
            pc.list_value_length(batch["bands"]).to_numpy()
        )
        top_k = (np.empty(0, np.int64),) * 3
        for row in block_rows:
            candidates = [top_k]
            for anchor_indices, block in _Block.of(row, width).by_label(
                batch["label"], same_label
            ):
                for i, interval in zip(
                    anchor_indices, block.codes.intervals(rotated[anchor_indices])
                ):
                    anchor_bounds = bounds[band_offsets[i] : band_offsets[i + 1]]
                    scorer = _Scorer(block, anchor_ids[i], anchors[i], anchor_bounds, k)
                    band_indices, ids, scores = scorer.best(*interval)
                    candidates.append((band_offsets[i] + band_indices, ids, scores))
            top_k = vectors.top_k_per_query(candidates, k)
        result_anchor_ids = anchor_ids[
            np.searchsorted(band_offsets, top_k[0], side="right") - 1
        ]
        positives = pc.struct_field(bands, "positive").take(top_k[0])
        column_names = ["anchor_id", "positive", "vec_id", "score"]
        return pa.table([result_anchor_ids, positives, *top_k[1:]], column_names)


def _score_band(positive: Column, low: Column, high: Column) -> Column:
    fields = "positive struct<id long, score long>, low long, high long"
    return struct(positive, low, high).cast(f"struct<{fields}>")


class _Block(NamedTuple):
    labels: pa.Array
    ids: np.ndarray
    integers: np.ndarray
    codes: Codes

    @classmethod
    def of(cls, row: dict, width: int) -> "_Block":
        ids = deserialise_array(row["ids"], np.int64)
        vector_bytes = deserialise_array(row["integers"], np.uint8).reshape(
            len(ids), -1
        )
        float_fields = {
            name: deserialise_array(row[name], float)
            for name in Codes._fields
            if name != "bits"
        }
        codes = Codes(
            bits=deserialise_array(row["bits"], np.uint64).reshape(-1, len(ids)),
            **float_fields,
        )
        return cls(
            row["labels"].values,
            ids,
            vector_bytes.view(f"i{vector_bytes.shape[1] // width}"),
            codes,
        )

    def by_label(
        self, anchor_labels: pa.ChunkedArray, same_label: bool
    ) -> Iterator[tuple]:
        """Yield each label's anchor indices and the rows with (or without) that label."""
        encoded_labels = self.labels.dictionary_encode()
        anchor_label_ids = (
            pc.index_in(anchor_labels, encoded_labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        order = np.argsort(anchor_label_ids, kind="stable")
        row_label_ids = encoded_labels.indices.to_numpy()
        for label_id, label_slice in iter_value_slices(anchor_label_ids[order]):
            if len(rows := np.flatnonzero((row_label_ids == label_id) == same_label)):
                columns = (self.labels.take(rows), self.ids[rows], self.integers[rows])
                yield order[label_slice], _Block(*columns, self.codes.take(rows))


class _Scorer(NamedTuple):
    """Top-k search of one block for one anchor. Each row of ``bands`` is a (min, max) score pair."""

    block: _Block
    own_id: int
    anchor: np.ndarray
    bands: np.ndarray
    count: int

    def best(self, estimates: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return band indices, ids and scores of each band's top rows, pruning by score interval."""
        upper_bounds, (min_scores, max_scores) = estimates + radii, self.bands.T
        is_candidate = (estimates - radii <= max_scores.max()) & (
            self.block.ids != self.own_id
        )
        pilot_rows = np.flatnonzero(is_candidate & (upper_bounds >= min_scores.min()))
        if len(pilot_rows) > _PILOT_SAMPLE_SIZE:
            pilot_rows = pilot_rows[
                np.argpartition(estimates[pilot_rows], -_PILOT_SAMPLE_SIZE)[
                    -_PILOT_SAMPLE_SIZE:
                ]
            ]
        pilot_top_k = band_indices, _, scores = self._scored(pilot_rows, min_scores)

        min_scores, is_candidate[pilot_rows] = min_scores.copy(), False
        is_kth = (
            np.arange(len(band_indices)) - np.searchsorted(band_indices, band_indices)
            == self.count - 1
        )
        min_scores[band_indices[is_kth]] = scores[is_kth]
        remaining_rows = np.flatnonzero(
            is_candidate & (upper_bounds >= min_scores.min())
        )
        return vectors.top_k_per_query(
            [pilot_top_k, self._scored(remaining_rows, min_scores)], self.count
        )

    def _scored(
        self, rows: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scores = integer_dot_products(
            self.block.integers.take(rows, axis=0), self.anchor
        )
        eligible = np.flatnonzero(scores >= min_scores.min())
        rows, scores = rows[eligible], scores[eligible]
        band_indices, positions = np.nonzero(
            (scores >= min_scores[:, None]) & (scores <= self.bands[:, 1:])
        )
        matches = band_indices, self.block.ids[rows[positions]], scores[positions]
        return vectors.top_k_per_query([matches], self.count)


def integer_dot_products(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute exact dot products. For speed, 8-bit inputs accumulate in int32 when that is safe."""
    fits_int32 = matrix.itemsize == vector.itemsize == 1 and len(vector) < 1 << 17
    acc_dtype = np.int32 if fits_int32 else np.int64
    return np.einsum(
        "nd,d->n", matrix.astype(acc_dtype), vector.astype(acc_dtype)
    ).astype(np.int64)
