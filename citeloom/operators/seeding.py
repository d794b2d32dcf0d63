"""Cluster initialization for k-means and LDA using k-means|| (Bahmani et al., 2012).

Two rounds oversample candidate centers, picking each document with a probability that grows with
its distance from the existing candidates. Every document is then assigned to its nearest candidate,
and the resulting Voronoi cells are clustered. A single title carries little signal, so each cell is
represented by the mean of its members. Only the cells' Gram matrix is collected to the driver. The
seeds are summed on the executors, so they retain every term regardless of vocabulary size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

from citeloom.operators import blocks
from citeloom.operators.sparse import (
    Block,
    deterministic_uniform,
    splitmix64,
    sum_by_key,
)
from citeloom.operators.term_matrix import TermMatrix, TermWeights, add_sparse

_SAMPLING_ROUNDS = 2
_CANDIDATES_PER_CLUSTER = 7
_GROUPING_RESTARTS = 8
_TERMS_PER_SHARD = 4_096
_DISTANCE_EPSILON = 1e-9

# A sampled document: its sampling key, its id, and the term ids and values of its unit vector.
_Candidate = tuple[float, int, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Seeds:
    """Vector sums and sizes of the initial clusters for each fit."""

    sums: TermWeights
    sizes: np.ndarray

    @classmethod
    def of(cls, matrix: TermMatrix, k: int, seed: int) -> "Seeds":
        """Cluster each fit's L2-normalized documents, excluding empty ones."""
        candidates = {fit: [] for fit in range(matrix.n_fits)}
        for round_index in range(_SAMPLING_ROUNDS):
            sampled = _sample_candidates(
                matrix,
                candidates,
                _CANDIDATES_PER_CLUSTER * k,
                seed * _SAMPLING_ROUNDS + round_index,
            )
            candidates = {
                fit: existing + sampled.get(fit, [])
                for fit, existing in candidates.items()
            }
        cell_clusters = {
            fit: find_best_grouping(gram, sizes, k, seed)
            for fit, (sizes, gram) in _compute_cell_stats(matrix, candidates).items()
        }

        def sum_by_cluster(
            block: Block, _: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            if not len(block.terms):
                return np.zeros((0, k)), np.zeros(k)
            normalized = block.normalized()
            assignments = cell_clusters[block.fit][
                _find_nearest_candidates(normalized, candidates[block.fit])[0]
            ]
            return normalized.sums_by(assignments, k)[0], np.bincount(
                assignments, np.diff(block.starts) > 0, k
            )

        zeros = matrix.new_weights(
            lambda _, ids: np.zeros((len(ids), k)), peak_width=2 * k
        )
        return cls(*zeros.sweep(sum_by_cluster))

    def centres(self) -> TermWeights:
        """Return the cluster centroids, with a zero vector for empty clusters."""
        sizes = np.maximum(self.sizes, 1)
        return self.sums.update(lambda fit, rows: rows / sizes[fit])

    def products(self) -> np.ndarray:
        """Return the Gram matrix of the cluster sums for each fit."""
        return self.sums.total(lambda _, rows: rows.T @ rows)


def explained(gram: np.ndarray, sizes: np.ndarray, assignments: np.ndarray) -> float:
    """Return the sum of squares explained by the centroids of a grouping of cells.

    Cells are described by their ``sizes`` and ``gram``, the inner products of their vector sums.
    """
    one_hot = np.eye(assignments.max() + 1)[assignments]
    squared_norms = (gram @ one_hot * one_hot).sum(axis=0)
    return float((squared_norms / np.maximum(sizes @ one_hot, 1)).sum())


def find_best_grouping(
    gram: np.ndarray, sizes: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Assign each cell to one of ``k`` groups, greedily maximizing ``explained``.

    Each random restart applies the best single-cell move until none improves the objective. Moves
    are scored by their exact change in cost (Hartigan's rule), which lets small groups grow.
    """
    rng = np.random.default_rng(seed)
    restarts = np.arange(_GROUPING_RESTARTS)
    cell_sq_norms = gram.diagonal()
    assignments = np.zeros((len(restarts), len(sizes)), np.intp)
    assignments[:, sizes > 0] = [
        rng.permutation(np.count_nonzero(sizes)) % k for _ in restarts
    ]
    while True:
        one_hot = np.eye(k)[assignments]
        dot_products = gram @ one_hot
        sign = 1 - 2 * one_hot
        group_sizes = (sizes @ one_hot)[:, None]
        group_sq_norms = (dot_products * one_hot).sum(axis=1, keepdims=True)
        deltas = group_sq_norms + 2 * sign * dot_products + cell_sq_norms[:, None]
        deltas /= np.maximum(group_sizes + sign * sizes[:, None], 1)
        deltas -= group_sq_norms / np.maximum(group_sizes, 1)
        gains = (deltas + (deltas * one_hot).sum(axis=2, keepdims=True)) * (1 - one_hot)
        cells, targets = np.divmod(gains.reshape(len(restarts), -1).argmax(axis=1), k)
        if not (
            improves := gains[restarts, cells, targets] > 1e-12 * sizes.sum()
        ).any():
            return max(
                assignments, key=lambda grouping: explained(gram, sizes, grouping)
            )
        assignments[restarts[improves], cells[improves]] = targets[improves]


def _find_nearest_candidates(
    normalized: Block, candidates: list[_Candidate]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's nearest candidate and squared distance. Ties break arbitrarily."""
    chunk_results = (
        _find_nearest_in_chunk(chunk, candidates)
        for chunk, _ in normalized.pieces(normalized.terms)
    )
    return tuple(map(np.concatenate, zip(*chunk_results)))


def _find_nearest_in_chunk(
    chunk: Block, candidates: list[_Candidate]
) -> tuple[np.ndarray, np.ndarray]:
    nearest = (splitmix64(chunk.doc_ids) % np.uint64(max(len(candidates), 1))).astype(
        np.intp
    )
    max_similarity = np.zeros(chunk.n_docs)
    term_order = np.argsort(chunk.columns)
    term_ids = chunk.terms[chunk.columns[term_order]]
    rows = chunk.rows[term_order]
    values = chunk.values[term_order]
    for index, (_, _, terms, weights) in enumerate(candidates):
        starts, stops = np.searchsorted(term_ids, [terms, terms + 1])
        counts = stops - starts
        matches = np.repeat(stops - np.cumsum(counts), counts) + np.arange(counts.sum())
        similarity = np.bincount(
            rows[matches], values[matches] * weights.repeat(counts), chunk.n_docs
        )
        nearest[similarity > max_similarity], max_similarity = index, np.maximum(
            similarity, max_similarity
        )
    return nearest, 2 - 2 * max_similarity


def _sample_candidates(
    matrix: TermMatrix,
    candidates: dict[int, list[_Candidate]],
    n_samples: int,
    seed: int,
) -> dict[int, list[_Candidate]]:
    """Sample in one pass, weighted by squared distance, keeping the smallest exponential keys."""

    def merge_samples(samples: list[list[_Candidate]]) -> list[_Candidate]:
        return sorted(chain(*samples), key=lambda candidate: candidate[:2])[:n_samples]

    def sample_block(block: Block) -> Iterator[blocks.BlockRow]:
        normalized = block.normalized()
        sq_distances = _find_nearest_candidates(normalized, candidates[block.fit])[1]
        rows = np.flatnonzero(
            (sq_distances > _DISTANCE_EPSILON) & (np.diff(block.starts) > 0)
        )
        sample_keys = (
            -np.log((1 - deterministic_uniform(block.doc_ids[rows], 1, seed)[:, 0]) / 2)
            / sq_distances[rows]
        )
        selected = np.argsort(sample_keys)[:n_samples]
        sampled = []
        for sample_key, row in zip(sample_keys[selected], rows[selected], strict=True):
            row_slice = slice(block.starts[row], block.starts[row + 1])
            terms = block.terms[block.columns[row_slice]]
            sampled.append(
                (sample_key, block.doc_ids[row], terms, normalized.values[row_slice])
            )
        yield block.fit, block.index, sampled

    return blocks.tree_reduce(
        matrix.each(sample_block), int(matrix.blocks_per_fit.max()), merge_samples
    )


def _compute_cell_stats(
    matrix: TermMatrix, candidates: dict[int, list[_Candidate]]
) -> dict[int, tuple]:
    """Return each fit's cell sizes and Gram matrix of cell sums, aggregated by term shard."""
    n_fits = matrix.n_fits
    term_offsets = matrix.bounds
    n_shards = 1 + int(np.diff(matrix.bounds).max()) // _TERMS_PER_SHARD

    def sum_by_shard(block: Block) -> Iterator[blocks.BlockRow]:
        normalized = block.normalized()
        n_cells = len(candidates[block.fit])
        cells = _find_nearest_candidates(normalized, candidates[block.fit])[0]
        terms = block.terms - term_offsets[block.fit]
        # Row 0 of the first shard holds the cell sizes, so term rows are offset by one.
        non_empty_doc_cells = cells[np.diff(block.starts) > 0]
        flat_indices = np.append(
            non_empty_doc_cells,
            (1 + terms[block.columns]) * n_cells + cells[block.rows],
        )
        flat_indices, sums = sum_by_key(
            flat_indices,
            np.append(np.ones(len(non_empty_doc_cells)), normalized.values),
        )
        for shard, shard_slice in blocks.iter_value_slices(
            flat_indices // max(_TERMS_PER_SHARD * n_cells, 1)
        ):
            yield shard * n_fits + block.fit, block.index, (
                flat_indices[shard_slice],
                sums[shard_slice, None],
            )

    def compute_shard_stats(
        key: int, partial_sums: blocks.PayloadsByPart
    ) -> Iterator[blocks.BlockRow]:
        (shard, fit), (flat_indices, sums) = divmod(key, n_fits), add_sparse(
            list(partial_sums.values())
        )
        dense = np.zeros((_TERMS_PER_SHARD, len(candidates[fit])))
        dense.flat[flat_indices % dense.size] = sums
        counts, term_sums = np.split(dense, [int(shard == 0)])
        yield fit, shard, np.vstack([counts.sum(axis=0), term_sums.T @ term_sums])

    n_blocks = int(matrix.blocks_per_fit.max())
    reduced = blocks.reduce_parts(
        matrix.each(sum_by_shard), n_blocks, blocks.FAN_IN, add_sparse
    )
    totals = blocks.tree_reduce(
        blocks.apply_by_key(reduced, n_shards * n_fits, compute_shard_stats),
        n_shards,
        sum,
    )
    return {fit: (total[0], total[1:]) for fit, total in totals.items()}
