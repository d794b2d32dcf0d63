"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes arrive in random order, so each layer can simply be a prefix of the layer below. A layer is
stored as a flat array with a fixed number of neighbour slots per node; an empty slot holds the
node's own id. Searches are batched and advance in lockstep, which vectorises graph traversal.
"""

from dataclasses import dataclass

import numpy as np

from citeloom.llm.batches import lengths_to_offsets, concat_ranges

_SEARCHES_PER_BATCH = 96
# Each search step expands 1 / _STEPS_PER_BEAM of the beam.
_STEPS_PER_BEAM = 12
# Nodes inserted in the same batch cannot find each other, so keep batches small relative to the graph.
_GROWTH_FACTOR = 8

# Candidates are packed into sortable keys: negated score, node id, and a low bit set once expanded.
_SENTINEL_KEY = np.int64(0x7FFFFFFF << 32 | 1)


@dataclass(frozen=True)
class Graph:
    """HNSW graph over float32 ``points``, using the inner product as the similarity measure."""

    points: np.ndarray
    degree: int
    layers: list[np.ndarray]

    @classmethod
    def over(
        cls, points: np.ndarray, degree: int, links: np.ndarray | None = None
    ) -> "Graph":
        """Create a graph from ``links`` as returned by ``flat``, or with no links if omitted."""
        shapes = [(len(points), 2 * degree)]
        while shapes[-1][0] > degree:
            shapes.append((-(-shapes[-1][0] // degree), degree))
        if links is None:
            links = np.concatenate(
                [np.arange(n, dtype=np.int32).repeat(k) for n, k in shapes]
            )
        parts = np.split(links, np.cumsum([n * k for n, k in shapes[:-1]]))
        return cls(
            points, degree, [part.reshape(shape) for part, shape in zip(parts, shapes)]
        )

    def flat(self) -> np.ndarray:
        return np.concatenate([layer.ravel() for layer in self.layers])

    def insert(self, start: int, stop: int) -> None:
        """Insert the nodes in ``[start, stop)``, linking them to previously inserted nodes.

        The last slot of the base layer is reserved for a ring through all nodes. This keeps every
        node reachable and lets a search escape a cluster of near-duplicates linked only to each other.
        """
        start, ring = max(start, 1), self.layers[0][:, -1]
        while start < stop:
            nodes = np.arange(
                start, min(start + 1 + start // _GROWTH_FACTOR, stop), dtype=np.int32
            )
            batch_links = [
                self._choose_links(batch) for batch in _split_into_batches(nodes)
            ]
            for level, layer in enumerate(self.layers):
                if start < len(layer):
                    adjacency = layer if level else layer[:, :-1]
                    self._connect(
                        adjacency,
                        start,
                        np.vstack([links[level] for links in batch_links]),
                    )
            ring[nodes], ring[0], start = nodes - 1, nodes[-1], nodes[-1] + 1

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the top ``beam_width`` nodes found per query, best first and padded with -1."""
        return np.vstack(
            [
                self._descend(batch, beam_width, 1)[0]
                for batch in _split_into_batches(queries)
            ]
        )

    def scores(self, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Compute the inner products between each query and the corresponding row of ``nodes``."""
        return (self.points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _descend(
        self, queries: np.ndarray, beam_width: int, n_beam_layers: int
    ) -> list[np.ndarray]:
        """Return candidates per layer: greedy search from the top, beam search in the lowest layers."""
        candidates = [np.zeros((len(queries), 1), np.int32)]
        for level, layer in reversed(list(enumerate(self.layers))):
            width = beam_width if level < n_beam_layers else 1
            candidates.insert(
                0, self._explore(layer, queries, candidates[0][:, :1], width)
            )
        return candidates

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Run best-first search on one layer until every node in the beam has been expanded."""
        query_ids = np.arange(len(queries))
        nodes_per_step = -(-beam_width // _STEPS_PER_BEAM)
        beam = np.full((len(queries), beam_width), _SENTINEL_KEY)
        beam[:, :1], result = (
            _encode_sort_keys(self.scores(entry_points, queries), entry_points),
            beam.copy(),
        )
        link_ids = np.arange(1, nodes_per_step * layer.shape[1] + 1)
        link_ids = link_ids.astype(np.min_scalar_type(len(link_ids)))
        visited = np.zeros(len(queries) * len(layer), link_ids.dtype)
        visited[query_ids * len(layer) + entry_points[:, 0]] = 1
        while len(query_ids):
            to_expand = np.argsort((beam & 1).astype(bool), axis=1, kind="stable")[
                :, :nodes_per_step
            ]
            rows = np.arange(len(beam))[:, None]
            neighbours = layer.take(
                _decode_node_ids(beam[rows, to_expand]), axis=0
            ).reshape(len(beam), -1)
            beam[rows, to_expand] |= 1
            # Deduplicate links to the same unvisited node: follow only the one recorded in ``visited``.
            flat_indices = query_ids[:, None] * len(layer) + neighbours
            was_visited, visited[flat_indices] = (
                visited.take(flat_indices) > 0,
                link_ids,
            )
            keys = _encode_sort_keys(self.scores(neighbours, queries), neighbours)
            np.putmask(
                keys,
                was_visited | (visited.take(flat_indices) != link_ids),
                _SENTINEL_KEY,
            )
            beam = np.sort(np.hstack([beam, keys]), axis=1)[:, :beam_width]
            if (is_done := (beam & 1).all(axis=1)).any():
                result[query_ids[is_done]] = beam[is_done]
                query_ids = query_ids[~is_done]
                beam = beam[~is_done]
                queries = queries[~is_done]
        return np.where(result == _SENTINEL_KEY, -1, _decode_node_ids(result)).astype(
            np.int32
        )

    def _choose_links(self, nodes: np.ndarray) -> list[np.ndarray]:
        """For each layer, select neighbours for the new nodes that belong to that layer."""
        n_layers = sum(nodes[0] < len(layer) for layer in self.layers)
        layer_candidates = self._descend(self.points[nodes], 3 * self.degree, n_layers)
        selected = []
        for layer, candidates in zip(self.layers, layer_candidates):
            layer_nodes = nodes[nodes < len(layer)]
            candidates = candidates[nodes < len(layer)]
            candidates = np.where(candidates < 0, layer_nodes[:, None], candidates)
            selected.append(self._spread(layer_nodes, candidates, self.degree))
        return selected

    def _spread(
        self, nodes: np.ndarray, candidates: np.ndarray, max_neighbours: int
    ) -> np.ndarray:
        """Select the nearest candidates, pruning any closer to a selected neighbour than to the node."""
        selected = nodes[:, None].repeat(max_neighbours, axis=1)
        rows = np.arange(len(nodes))
        vectors = self.points.take(candidates, axis=0)
        similarity = (vectors @ self.points[nodes, :, None])[:, :, 0]
        similarity[candidates == nodes[:, None]] = -np.inf
        pairwise_similarity = vectors @ np.ascontiguousarray(vectors.mT)
        for slot in range(max_neighbours):
            best = similarity.argmax(axis=1)
            if not (has_candidate := similarity[rows, best] > -np.inf).any():
                break
            selected[has_candidate, slot] = candidates[rows, best][has_candidate]
            np.putmask(
                similarity, pairwise_similarity[rows, best] > similarity, -np.inf
            )
            similarity[rows, best] = -np.inf
        return selected

    def _connect(
        self, adjacency: np.ndarray, start: int, neighbours: np.ndarray
    ) -> None:
        """Add forward and reverse links for new nodes, then prune adjacency lists that overflow."""
        new_nodes = np.arange(start, start + len(neighbours), dtype=np.int32)
        max_degree = adjacency.shape[1]
        adjacency[new_nodes, : neighbours.shape[1]] = neighbours
        rows, columns = np.nonzero(neighbours != new_nodes[:, None])
        order = np.lexsort((columns, neighbours[rows, columns]))
        targets, counts = np.unique(neighbours[rows, columns], return_counts=True)
        capped_counts = np.minimum(counts, max_degree)
        reverse_links = targets[:, None].repeat(capped_counts.max(), axis=1)
        sources = new_nodes[
            rows[order[concat_ranges(lengths_to_offsets(counts)[:-1], capped_counts)]]
        ]
        reverse_links[np.arange(capped_counts.max()) < capped_counts[:, None]] = sources

        merged = np.hstack([adjacency[targets], reverse_links])
        is_empty = merged == targets[:, None]
        merged = np.take_along_axis(
            merged, np.argsort(is_empty, axis=1, kind="stable"), axis=1
        )
        adjacency[targets], degrees = merged[:, :max_degree], (~is_empty).sum(axis=1)
        overflowing = np.flatnonzero(degrees > max_degree)
        for batch in _split_into_batches(
            overflowing[np.argsort(degrees[overflowing], kind="stable")]
        ):
            batch_width = degrees[batch[-1]]
            adjacency[targets[batch]] = self._spread(
                targets[batch], merged[batch, :batch_width], max_degree
            )


def _split_into_batches(items: np.ndarray) -> list[np.ndarray]:
    return [
        items[i : i + _SEARCHES_PER_BATCH]
        for i in range(0, len(items), _SEARCHES_PER_BATCH)
    ]


def _encode_sort_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    bits = (-scores).view(np.int32)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)).astype(np.int64) << 32 | nodes << 1


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1
