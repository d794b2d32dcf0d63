"""A block-partitioned sparse document-term matrix and per-term weights for iterative algorithms.

k-means, PCA and LDA share one pattern: send each block the current weights of its terms, compute
partial sums per term, aggregate them, and derive new weights. The matrix is shuffled into blocks
once. The weights of a small matrix are broadcast and summed on the driver. Above
``citeloom.collectedEntries`` or ``citeloom.collectedTerms`` they are summed by a shuffle and stored
in shards that the tasks read. Weights larger than ``citeloom.modelBytes`` are kept in a table that
is joined to the blocks, so the vocabulary size is never limited by one machine.

A matrix may hold several independent problems, indexed by ``fit``, each with its own range of
term ids. All fits share every pass over the data.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from citeloom.limits import (
    BLOCK_ENTRIES,
    COLLECTED_ENTRIES,
    COLLECTED_TERMS,
    MODEL_BYTES,
)
from citeloom.operators import blocks
from citeloom.operators.blocks import BlockRow
from citeloom.operators.joins import salted_join
from citeloom.operators.sparse import Block
from citeloom.operators.weight_files import TERMS_PER_SHARD, WeightFiles
from citeloom.storage import (
    is_scratch_arrow_accessible,
    checkpoint,
    stage,
    stage_partitioned,
)

# Small matrices are still split into this many blocks, unless the blocks would be tiny. The split
# depends only on the data, so results are reproducible on any cluster.
_MIN_BLOCKS = 8
_MIN_BLOCK_ENTRIES = 4_000
_TOTALS_KEY = -1
_WEIGHT_SCHEMA = "fit int, term_id long, values array<double>"
_DOCUMENT_SCHEMA = "fit int, doc_id long, values array<double>"

Aggregate = Callable[[str], Column]
TermFunction = Callable[[int, np.ndarray], np.ndarray]
DocumentFunction = Callable[[Block, np.ndarray], np.ndarray]
BlockVisitor = Callable[[Block, np.ndarray], Iterable[np.ndarray]]
Kernel = Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray]]


def broadcast_capacity(spark: SparkSession, width: int) -> int:
    """Return the maximum number of terms whose ``width``-column weights can be held in memory."""
    return MODEL_BYTES.of(spark) // (8 * width)


@dataclass(frozen=True)
class TermMatrix:
    """Checkpointed ``Block`` rows. Fit ``f`` has term ids ``bounds[f]`` to ``bounds[f + 1]``."""

    blocks: DataFrame
    terms: DataFrame
    bounds: np.ndarray
    blocks_per_fit: np.ndarray
    n_entries: int

    @classmethod
    def of(
        cls,
        entries: DataFrame,
        terms: DataFrame,
        entry_count: Column,
        n_fits: int = 1,
        normalize: bool = False,
    ) -> "TermMatrix":
        """Build a matrix from ``(doc_id, term_id, weight)`` and ``(term_id, term)`` rows.

        ``entry_count`` is an aggregate over a fit's terms that gives its number of entries.
        Duplicate entries are summed, and ``normalize`` then scales each document to unit length.
        A null ``term_id`` only records that the document exists. With several fits, both tables
        also have a ``fit`` column, and term ids increase with it. An optional ``label`` column is
        passed through with the documents.
        """
        if "fit" not in terms.columns:
            entries = entries.withColumn("fit", lit(0))
            terms = terms.withColumn("fit", lit(0))
        n_terms, n_entries = np.zeros((2, n_fits), dtype=np.int64)
        for fit, *counts in terms.groupBy("fit").agg(count("*"), entry_count).collect():
            n_terms[fit], n_entries[fit] = counts
        target_size = max(-(-n_entries.sum() // _MIN_BLOCKS), _MIN_BLOCK_ENTRIES)
        max_size = BLOCK_ENTRIES.of(entries.sparkSession)
        blocks_per_fit = np.maximum(-(-n_entries // min(target_size, max_size)), 1)
        first_key = np.cumsum(blocks_per_fit) - blocks_per_fit
        label_cols = ["label"] if "label" in entries.columns else []

        def build_block(key: int, rows: pa.Table) -> Iterator[BlockRow]:
            fit = int(np.searchsorted(first_key, key, side="right")) - 1
            columns = (
                rows["doc_id"],
                rows["term_id"].fill_null(-1),
                rows["weight"].fill_null(0),
            )
            arrays = (
                column.to_numpy()
                for column in (*columns, *rows.select(label_cols).columns)
            )
            block = Block.of(fit, key - int(first_key[fit]), *arrays)
            yield key, 0, (block.normalized() if normalize else block).payload()

        fit = col("fit")
        offset = pmod(xxhash64("doc_id"), lit(blocks_per_fit.tolist())[fit])
        key = (lit(first_key.tolist())[fit] + offset).cast("int").alias("key")
        keyed_df = entries.select(
            key, "doc_id", "term_id", col("weight").cast("double"), *label_cols
        )
        # A Python worker receives all blocks of a partition at once, so give each full-size block
        # its own partition.
        n_tasks = int(-(-n_entries.sum() // max_size))
        blocks_df = checkpoint(
            blocks.build_blocks(
                keyed_df, int(blocks_per_fit.sum()), build_block, n_tasks
            )
        )
        return cls(
            blocks_df,
            terms,
            np.cumsum([0, *n_terms]),
            blocks_per_fit,
            int(n_entries.sum()),
        )

    @property
    def n_fits(self) -> int:
        return len(self.blocks_per_fit)

    @property
    def n_blocks(self) -> int:
        return int(self.blocks_per_fit.sum())

    @property
    def term_ids(self) -> DataFrame:
        return self.terms.select("fit", "term_id")

    @cached_property
    def routes(self) -> DataFrame:
        """The routing table that maps each block ``key`` to every ``term_id`` in that block."""

        def build_routes(key: int, payload: tuple):
            terms = Block(*payload).terms
            return np.full(len(terms), key), terms

        return stage(blocks.to_rows(self.blocks, "key int, term_id long", build_routes))

    def each(self, func: Callable[[Block], Iterator[BlockRow]]) -> DataFrame:
        """Apply ``func`` to every block and return the block rows it yields."""
        return blocks.each(self.blocks, lambda _, payload: func(Block(*payload)))

    def mini_batches(self, n_batches: int) -> list["TermMatrix"]:
        """Split the documents into random mini-batches.

        Each is stored in its own partition, so a pass over one does not read the others.
        """

        def split_block(key: int, payload: tuple) -> Iterator[BlockRow]:
            for batch_index in range(n_batches):
                if (batch := Block(*payload).mini_batch(batch_index, n_batches)).n_docs:
                    yield key, batch_index, batch.payload()

        staged_df = stage_partitioned(blocks.each(self.blocks, split_block), "part")
        return [
            replace(self, blocks=staged_df.filter(col("part") == i))
            for i in range(n_batches)
        ]

    def new_weights(self, initializer: TermFunction, peak_width: int) -> "TermWeights":
        """Create weights from ``initializer(fit, term_ids)``.

        The weights may later grow to ``peak_width`` columns.
        """
        table = self.term_ids.withColumn("values", array(col("term_id").cast("double")))
        if not self._can_broadcast(peak_width):
            id_weights = TableWeights(self, table, 1)
        elif self._is_sharded():
            id_weights = ShardedWeights.of(self, table, 1)
        else:
            id_weights = BroadcastWeights(
                self, np.arange(self.bounds[-1], dtype=float)[:, None]
            )
        return id_weights.update(
            lambda fit, rows: initializer(fit, rows[:, 0].astype(np.int64))
        )

    def stored_weights(
        self, table: DataFrame, width: int, peak_width: int
    ) -> "TermWeights":
        """Load weights from a ``(term_id, values)`` table that covers every term."""
        if not self._can_broadcast(peak_width):
            return TableWeights(self, self.term_ids.join(table, "term_id"), width)
        if self._is_sharded():
            return ShardedWeights.of(self, table, width)
        rows = table.toArrow()
        values = np.zeros((self.bounds[-1], width))
        values[rows["term_id"].to_numpy()] = blocks.as_matrix(rows["values"], width)
        return BroadcastWeights(self, values)

    def _is_sharded(self) -> bool:
        spark = self.blocks.sparkSession
        is_wide = np.diff(self.bounds).max() > COLLECTED_TERMS.of(spark)
        return (
            is_wide or self.n_entries > COLLECTED_ENTRIES.of(spark)
        ) and is_scratch_arrow_accessible(spark)

    def _can_broadcast(self, width: int) -> bool:
        return self.bounds[-1] <= broadcast_capacity(self.blocks.sparkSession, width)


class TermWeights(ABC):
    """A dense vector of ``width`` weights for each term of a matrix."""

    matrix: TermMatrix
    width: int

    @abstractmethod
    def update(self, func: TermFunction) -> "TermWeights":
        """Replace the rows with ``func(fit, rows)``, which must process each row independently."""

    @abstractmethod
    def total(self, func: TermFunction, combine: Aggregate = F.sum) -> np.ndarray:
        """Aggregate the rows of each fit into the small array ``func(fit, rows)``.

        ``combine`` merges the partial results computed on subsets of the rows.
        """

    @abstractmethod
    def beside(self, other: "TermWeights") -> "TermWeights":
        """Append the columns of ``other``, which must belong to the same matrix."""

    @abstractmethod
    def sweep(
        self, kernel: Kernel, batch: TermMatrix | None = None
    ) -> tuple["TermWeights", np.ndarray]:
        """Run one pass over the matrix, or over one of its ``mini_batches``.

        ``kernel(block, term_weights)`` returns an array shaped like ``term_weights`` and a vector
        of ``width`` totals. The result is the arrays summed per term and the totals summed per fit.
        """

    @abstractmethod
    def visit(self, func: BlockVisitor, schema: str) -> DataFrame:
        """Map blocks to rows with ``func(block, term_weights)``, which returns column arrays."""

    def per_document(self, func: DocumentFunction) -> DataFrame:
        """Return ``(fit, doc_id, values)`` rows computed by ``func(block, term_weights)``."""

        def build_columns(block: Block, weights: np.ndarray) -> tuple:
            return np.full(block.n_docs, block.fit), block.doc_ids, func(block, weights)

        return self.visit(build_columns, _DOCUMENT_SCHEMA)

    def over(self, matrix: TermMatrix) -> "TermWeights":
        """Bind these weights to another matrix with the same vocabulary."""
        return replace(self, matrix=matrix)

    @abstractmethod
    def to_table(self) -> DataFrame:
        """Return the matrix's terms table with each term's weights in a ``values`` column."""


def _to_arrow_table(
    fit: int, ids: np.ndarray, values: np.ndarray, id_col: str = "term_id"
) -> pa.Table:
    fits = np.full(len(ids), fit, dtype=np.int32)
    return pa.table(
        {"fit": fits, id_col: ids, "values": blocks.as_column(values.astype(float))}
    )


def add_sparse(
    pieces: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum rows by id. Each piece is an ``(ids, values)`` pair with one row per distinct id."""
    ids = np.unique(np.concatenate([piece_ids for piece_ids, _ in pieces]))
    sums = np.zeros((len(ids), pieces[0][1].shape[1]))
    for piece_ids, values in pieces:
        sums[np.searchsorted(ids, piece_ids)] += values
    return ids, sums


def _partial_sums(
    block: Block, sums: np.ndarray, totals: np.ndarray
) -> Iterator[BlockRow]:
    """Split a kernel's result into partial sums for ``add_sparse``, keyed by term shard or by fit.

    Blocks from two fits may emit the same part number for one shard. Their terms are disjoint, so
    the summation order does not matter.
    """
    yield _TOTALS_KEY - block.fit, block.index, (np.array([block.fit]), totals[None, :])
    is_nonzero = sums.any(axis=1)
    ids = block.terms[is_nonzero]
    sums = sums[is_nonzero]
    for shard, row_slice in blocks.iter_value_slices(ids // TERMS_PER_SHARD):
        yield shard, block.index, (ids[row_slice], sums[row_slice])


@dataclass(frozen=True)
class BroadcastWeights(TermWeights):
    """Size-limited weights held in memory and broadcast. The summation order is deterministic."""

    matrix: TermMatrix
    values: np.ndarray

    @property
    def width(self) -> int:
        return self.values.shape[1]

    def _by_fit(self) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(np.split(self.values, self.matrix.bounds[1:-1]))

    def update(self, func: TermFunction) -> TermWeights:
        return BroadcastWeights(
            self.matrix, np.vstack([func(*group) for group in self._by_fit()])
        )

    def total(self, func: TermFunction, combine: Aggregate = F.sum) -> np.ndarray:
        return np.stack([func(*group) for group in self._by_fit()])

    def beside(self, other: TermWeights) -> TermWeights:
        if not isinstance(other, BroadcastWeights):
            return TableWeights.of(self).beside(other)
        return BroadcastWeights(self.matrix, np.hstack([self.values, other.values]))

    def sweep(
        self, kernel: Kernel, batch: TermMatrix | None = None
    ) -> tuple[TermWeights, np.ndarray]:
        spark = self.matrix.blocks.sparkSession
        bc_weights = spark.sparkContext.broadcast(self.values)

        def apply_kernel(block: Block) -> Iterator[BlockRow]:
            return _partial_sums(block, *kernel(block, bc_weights.value[block.terms]))

        # Each part left after the reduce is at most the size of the weights, which bounds the
        # data collected to the driver.
        max_parts = min(
            MODEL_BYTES.of(spark) // max(2 * self.values.nbytes, 1), blocks.FAN_IN
        )
        n_parts = int(self.matrix.blocks_per_fit.max())
        partials = (batch or self.matrix).each(apply_kernel)
        collected = blocks.collect(
            blocks.reduce_parts(partials, n_parts, max_parts, add_sparse)
        )
        bc_weights.destroy()
        sums = np.zeros_like(self.values)
        totals = np.zeros((self.matrix.n_fits, self.width))
        for key, pieces in collected.items():
            for ids, values in pieces:
                (totals if key <= _TOTALS_KEY else sums)[ids] += values
        return BroadcastWeights(self.matrix, sums), totals

    def visit(self, func: BlockVisitor, schema: str) -> DataFrame:
        bc_weights = self.matrix.blocks.sparkSession.sparkContext.broadcast(self.values)
        return _map_blocks_locally(
            self.matrix, lambda ids: bc_weights.value[ids], func, schema
        )

    def to_table(self) -> DataFrame:
        bc_weights = self.matrix.blocks.sparkSession.sparkContext.broadcast(self.values)

        def get_weights(term_ids: pa.Array) -> pa.Array:
            return blocks.as_column(bc_weights.value[term_ids.to_numpy()])

        values = arrow_udf(get_weights, "array<double>")("term_id")
        return self.matrix.terms.withColumn("values", values)


@dataclass(frozen=True)
class ShardedWeights(TermWeights):
    """Size-limited weights in shards that bypass the driver. Summation order is deterministic."""

    matrix: TermMatrix
    files: WeightFiles

    @classmethod
    def of(cls, matrix: TermMatrix, table: DataFrame, width: int) -> "ShardedWeights":
        """Build from a ``(term_id, values)`` table with exactly one row per term."""

        def build_shard(shard: int, rows: pa.Table) -> Iterator[BlockRow]:
            yield shard, 0, blocks.as_matrix(rows.sort_by("term_id")["values"], width)

        keyed_df = table.selectExpr(
            f"int(term_id div {TERMS_PER_SHARD}) AS key", "term_id", "values"
        )
        empty = cls(matrix, WeightFiles(matrix.bounds, ()))
        return empty._store(
            blocks.build_blocks(keyed_df, empty.files.n_shards, build_shard), width
        )

    @property
    def width(self) -> int:
        return self.files.width

    def _store(self, shards: DataFrame, width: int) -> "ShardedWeights":
        return ShardedWeights(
            self.matrix, WeightFiles.write(shards, self.matrix.bounds, width)
        )

    def _shards(self) -> DataFrame:
        return blocks.create_key_range(
            self.matrix.blocks.sparkSession, self.files.n_shards
        )

    def update(self, func: TermFunction) -> TermWeights:
        files = self.files

        def update_shard(shard: int, _: None) -> Iterator[BlockRow]:
            yield shard, 0, np.vstack([func(*group) for group in files.by_fit(shard)])

        width = func(0, np.empty((0, self.width))).shape[1]
        return self._store(blocks.each(self._shards(), update_shard), width)

    def total(self, func: TermFunction, combine: Aggregate = F.sum) -> np.ndarray:
        files = self.files
        reducer = {F.sum: np.sum, F.max: np.max, F.min: np.min}[combine]

        def aggregate_shard(shard: int, _: None) -> Iterator[BlockRow]:
            return ((fit, shard, func(fit, rows)) for fit, rows in files.by_fit(shard))

        partials = blocks.collect(blocks.each(self._shards(), aggregate_shard))
        default = [func(0, np.empty((0, self.width)))]
        return np.stack(
            [
                reducer(partials.get(fit, default), 0)
                for fit in range(self.matrix.n_fits)
            ]
        )

    def beside(self, other: TermWeights) -> TermWeights:
        if not isinstance(other, ShardedWeights):
            return TableWeights.of(self).beside(other)
        tables = self.files.tables + other.files.tables
        return ShardedWeights(self.matrix, replace(self.files, tables=tables))

    def sweep(
        self, kernel: Kernel, batch: TermMatrix | None = None
    ) -> tuple[TermWeights, np.ndarray]:
        files = self.files
        fits = range(self.matrix.n_fits)

        def apply_kernel(block: Block) -> Iterator[BlockRow]:
            return _partial_sums(block, *kernel(block, files.take(block.terms)))

        def merge_partials(key: int, pieces: pa.Table) -> Iterator[BlockRow]:
            ids, sums = add_sparse(blocks.sorted_payloads(pieces))
            row_ids = ids if key <= _TOTALS_KEY else files.ids(key)
            dense = np.zeros((len(row_ids), files.width))
            dense[ids - row_ids[0]] = sums
            yield key, 0, dense

        partials = (batch or self.matrix).each(apply_kernel)
        n_parts = self.matrix.blocks_per_fit.max()
        reduced = blocks.reduce_parts(partials, int(n_parts), blocks.FAN_IN, add_sparse)
        sums = self._store(
            blocks.build_blocks(reduced, files.n_shards, merge_partials), self.width
        )
        return sums, np.vstack([sums.files.read(_TOTALS_KEY - fit, 1) for fit in fits])

    def visit(self, func: BlockVisitor, schema: str) -> DataFrame:
        return _map_blocks_locally(self.matrix, self.files.take, func, schema)

    def to_table(self) -> DataFrame:
        files = self.files
        schema = "term_id long, values array<double>"
        weights_df = blocks.to_rows(
            self._shards(), schema, lambda key, _: (files.ids(key), files.shard(key))
        )
        return self.matrix.terms.join(weights_df, "term_id").select(
            *self.matrix.terms.columns, "values"
        )


def _map_blocks_locally(
    matrix: TermMatrix,
    get_weights: Callable[[np.ndarray], np.ndarray],
    func: BlockVisitor,
    schema: str,
) -> DataFrame:
    def map_block(_: int, payload: tuple) -> Iterator[Iterable[np.ndarray]]:
        block = Block(*payload)
        return (func(*chunk) for chunk in block.pieces(get_weights(block.terms)))

    return blocks.to_rows_chunked(matrix.blocks, schema, map_block)


@dataclass(frozen=True)
class TableWeights(TermWeights):
    """Weights of any size in a ``(fit, term_id, values)`` table. Each pass stages its sums."""

    matrix: TermMatrix
    table: DataFrame
    width: int

    @classmethod
    def of(cls, weights: TermWeights) -> "TableWeights":
        if isinstance(weights, cls):
            return weights
        table = weights.to_table().select("fit", "term_id", "values")
        return cls(weights.matrix, table, weights.width)

    def _map(
        self, func: Callable[[int, np.ndarray, np.ndarray], pa.Table]
    ) -> DataFrame:
        width = self.width

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fits = batch["fit"].to_numpy()
                ids = batch["term_id"].to_numpy()
                values = blocks.as_matrix(batch["values"], width)
                for fit in np.unique(fits).tolist():
                    yield from func(
                        fit, ids[fits == fit], values[fits == fit]
                    ).to_batches()

        return self.table.mapInArrow(map_batches, _WEIGHT_SCHEMA)

    def update(self, func: TermFunction) -> TermWeights:
        width = func(0, np.empty((0, self.width))).shape[1]
        updated_df = self._map(
            lambda fit, ids, rows: _to_arrow_table(fit, ids, func(fit, rows))
        )
        return TableWeights(self.matrix, stage(updated_df), width)

    def total(self, func: TermFunction, combine: Aggregate = F.sum) -> np.ndarray:
        def aggregate_rows(fit: int, ids: np.ndarray, rows: np.ndarray) -> pa.Table:
            return _to_arrow_table(fit, ids[:1], func(fit, rows).reshape(1, -1))

        exploded_df = self._map(aggregate_rows).select("fit", posexplode("values"))
        totals = np.zeros(
            (self.matrix.n_fits, *func(0, np.empty((0, self.width))).shape)
        )
        for fit, position, value in (
            exploded_df.groupBy("fit", "pos").agg(combine("col")).collect()
        ):
            totals[fit].flat[position] = value
        return totals

    def beside(self, other: TermWeights) -> TermWeights:
        right_df = TableWeights.of(other).table.select(
            "term_id", col("values").alias("more")
        )
        joined_df = self.table.join(right_df, "term_id").select(
            "fit", "term_id", concat("values", "more").alias("values")
        )
        return TableWeights(self.matrix, joined_df, self.width + other.width)

    def _visit(
        self,
        matrix: TermMatrix,
        func: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        width = self.width

        def apply_to_cogroup(block_rows: pa.Table, weight_rows: pa.Table) -> pa.Table:
            (payload,) = blocks.parts(block_rows).values()
            block = Block(*payload)
            return func(
                block, blocks.as_matrix(weight_rows.sort_by("term_id")["values"], width)
            )

        weights_df = salted_join(matrix.routes, self.table.drop("fit"), ["term_id"])
        partitioned = (
            blocks.partition_by_key(df, matrix.n_blocks)
            for df in (matrix.blocks, weights_df)
        )
        grouped_blocks, grouped_weights = (df.groupBy("key") for df in partitioned)
        return grouped_blocks.cogroup(grouped_weights).applyInArrow(
            apply_to_cogroup, schema
        )

    def sweep(
        self, kernel: Kernel, batch: TermMatrix | None = None
    ) -> tuple[TermWeights, np.ndarray]:
        def apply_kernel(block: Block, weights: np.ndarray) -> pa.Table:
            sums, block_totals = kernel(block, weights)
            return _to_arrow_table(
                block.fit,
                np.append(block.terms, _TOTALS_KEY),
                np.vstack([sums, block_totals]),
            )

        zeros_df = self.matrix.term_ids.withColumn("values", lit([0.0] * self.width))
        vector_sum = array(*(F.sum(col("values")[i]) for i in range(self.width))).alias(
            "values"
        )
        partials = self._visit(
            batch or self.matrix, apply_kernel, _WEIGHT_SCHEMA
        ).unionByName(zeros_df)
        sums_df = stage(partials.groupBy("fit", "term_id").agg(vector_sum))
        totals = np.zeros((self.matrix.n_fits, self.width))
        for fit, _, values in sums_df.filter(col("term_id") == _TOTALS_KEY).collect():
            totals[fit] = values
        term_sums_df = sums_df.filter(col("term_id") != _TOTALS_KEY)
        return TableWeights(self.matrix, term_sums_df, self.width), totals

    def visit(self, func: BlockVisitor, schema: str) -> DataFrame:
        build_batch = blocks.make_batch_builder(schema)
        return self._visit(
            self.matrix, lambda *args: pa.table(build_batch(func(*args))), schema
        )

    def to_table(self) -> DataFrame:
        return self.matrix.terms.join(self.table, ["fit", "term_id"])
