"""Task-local sparse representation of one block of a document-term matrix."""

from collections.abc import Iterator
from dataclasses import dataclass, fields, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

# Small enough that one dense row per entry fits in the CPU cache.
_ENTRIES_PER_CHUNK = 32_768


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash, a collision-free pseudo-random mapping of 64-bit integers."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def deterministic_uniform(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """Return ``width`` uniform values in [-1, 1] for each id, independent of partitioning."""
    column_seeds = splitmix64(
        splitmix64(np.full(width, seed)) + np.arange(width, dtype=np.uint64)
    )
    return splitmix64(splitmix64(ids)[:, None] ^ column_seeds) / 2.0**63 - 1.0


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their values summed in input order. Sorts ``keys`` in place."""
    values = values[np.argsort(keys, kind="stable")].astype(float, copy=False)
    keys.sort()
    is_first = np.ones(len(keys), dtype=bool)
    is_first[1:] = keys[1:] != keys[:-1]
    duplicate_indices = np.flatnonzero(~is_first)
    sums = values[is_first]
    values = values[duplicate_indices]
    duplicate_indices -= np.arange(1, len(duplicate_indices) + 1)
    np.add.at(sums, duplicate_indices, values)
    return keys[is_first], sums


def _searchsorted_unique(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Run ``searchsorted``, sorting and deduplicating the queries first for speed."""
    unique_queries, inverse = np.unique(queries, return_inverse=True)
    return np.searchsorted(sorted_values, unique_queries)[inverse]


@dataclass(frozen=True)
class Block:
    """Documents in compressed sparse row (CSR) format, in a deterministic pseudo-random order.

    ``columns`` index into ``terms``, the sorted term ids present in the block. ``index`` is the
    block's position within its ``fit``. ``labels``, if set, holds one number per document.
    """

    fit: int
    index: int
    doc_ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    labels: np.ndarray | None = None

    @classmethod
    def of(
        cls,
        fit: int,
        index: int,
        doc_ids: np.ndarray,
        term_ids: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray | None = None,
    ) -> "Block":
        """Build a block from unordered entries. Duplicates must be equal and are summed.

        A negative term id is a placeholder that registers its document without adding an entry.
        """
        first_indices = np.unique(doc_ids, return_index=True)[1]
        hashes, order = np.unique(splitmix64(doc_ids[first_indices]), return_index=True)
        first_indices = first_indices[order]
        terms = np.unique(term_ids[term_ids >= 0])
        flat_indices = np.empty(len(doc_ids), dtype=np.int64)
        width = max(len(terms), 1)
        for start in range(0, len(flat_indices), _ENTRIES_PER_CHUNK):
            chunk = slice(start, start + _ENTRIES_PER_CHUNK)
            rows = _searchsorted_unique(hashes, splitmix64(doc_ids[chunk]))
            columns = _searchsorted_unique(terms, term_ids[chunk])
            flat_indices[chunk] = np.where(
                term_ids[chunk] >= 0, rows * width + columns, -1
            )
        flat_indices, sums = sum_by_key(flat_indices, values)
        starts = np.searchsorted(
            flat_indices, np.arange(len(first_indices) + 1) * width
        )
        columns = (flat_indices[starts[0] :] % width).astype(np.int32)
        sums = sums[starts[0] :]
        doc_labels = None if labels is None else labels[first_indices]
        return cls(
            fit,
            index,
            doc_ids[first_indices],
            starts - starts[0],
            terms,
            columns,
            sums,
            doc_labels,
        )

    def payload(self) -> tuple:
        """Return the field values as a tuple, in constructor order."""
        return tuple(getattr(self, field.name) for field in fields(self))

    @property
    def n_docs(self) -> int:
        return len(self.doc_ids)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row (document) index of each entry."""
        return np.repeat(np.arange(self.n_docs), np.diff(self.starts))

    def mini_batch(self, batch_index: int, n_batches: int) -> "Block":
        """Return one of ``n_batches`` slices, each a random sample with only the terms it uses."""
        return self._run(
            self.n_docs * batch_index // n_batches,
            self.n_docs * (batch_index + 1) // n_batches,
        )

    def pieces(self, term_matrix: np.ndarray) -> Iterator[tuple["Block", np.ndarray]]:
        """Yield size-bounded chunks of whole documents with their rows of ``term_matrix``."""
        boundaries = np.flatnonzero(np.diff(self.starts[:-1] // _ENTRIES_PER_CHUNK)) + 1
        for start, stop in pairwise([0, *boundaries, self.n_docs]):
            chunk = self._run(start, stop)
            yield chunk, term_matrix[np.searchsorted(self.terms, chunk.terms)]

    def _run(self, start: int, stop: int) -> "Block":
        starts = self.starts[start : stop + 1]
        entry_slice = slice(starts[0], starts[-1])
        used_columns, columns = np.unique(
            self.columns[entry_slice], return_inverse=True
        )
        return Block(
            self.fit,
            self.index,
            self.doc_ids[start:stop],
            starts - starts[0],
            self.terms[used_columns],
            columns.astype(np.int32),
            self.values[entry_slice],
            None if self.labels is None else self.labels[start:stop],
        )

    @cached_property
    def squared_lengths(self) -> np.ndarray:
        return np.bincount(self.rows, self.values**2, self.n_docs)

    def normalized(self) -> "Block":
        """Return a copy with each document scaled to unit L2 norm."""
        return replace(
            self, values=self.values / np.sqrt(self.squared_lengths[self.rows])
        )

    def scaled(self, factors: np.ndarray) -> "Block":
        """Return a copy with each document multiplied by its factor."""
        return replace(self, values=self.values * factors[self.rows])

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Return a small selection of documents as a dense terms-by-documents array."""
        dense = np.zeros((len(self.terms), len(rows)))
        for column, row in enumerate(rows):
            row_slice = slice(self.starts[row], self.starts[row + 1])
            dense[self.columns[row_slice], column] = self.values[row_slice]
        return dense

    def sums_by(self, groups: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the vector sums (terms by ``k``) and document counts of each group."""
        flat_indices = self.columns.astype(np.intp) * k + groups[self.rows]
        sums = np.bincount(flat_indices, self.values, len(self.terms) * k).reshape(
            -1, k
        )
        return sums, np.bincount(groups, minlength=k)

    def entry_products(
        self, doc_matrix: np.ndarray, term_matrix: np.ndarray
    ) -> np.ndarray:
        """Return the dot product of the matching document row and term row for each entry."""
        products = np.empty(len(self.values))
        for start in range(0, len(products), _ENTRIES_PER_CHUNK):
            chunk = slice(start, start + _ENTRIES_PER_CHUNK)
            factors = doc_matrix[self.rows[chunk]], term_matrix[self.columns[chunk]]
            products[chunk] = np.einsum("nk,nk->n", *factors)
        return products

    def times(self, term_matrix: np.ndarray) -> np.ndarray:
        """Multiply the block by a dense terms-by-k array."""
        return self._product(
            term_matrix, self.columns.astype(np.intp), self.rows, self.n_docs
        )

    def transposed_times(self, doc_matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed block by a dense documents-by-k array."""
        return self._product(
            doc_matrix, self.rows, self.columns.astype(np.intp), len(self.terms)
        )

    def _product(
        self,
        dense: np.ndarray,
        input_indices: np.ndarray,
        output_indices: np.ndarray,
        size: int,
    ):
        result = np.empty((dense.shape[1], size))
        for k, column in enumerate(np.ascontiguousarray(dense.T)):
            result[k] = np.bincount(
                output_indices, column[input_indices] * self.values, size
            )
        return result.T
