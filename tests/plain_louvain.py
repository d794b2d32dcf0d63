"""Modularity and the sequential Louvain method (Blondel et al., 2008), in plain Python."""

from collections import Counter, defaultdict


def reference_modularity(edges: set[tuple], community: dict) -> float:
    n_internal_edges = sum(community[a] == community[b] for a, b in edges)
    volumes = Counter()
    volumes.update(community[node] for edge in edges for node in edge)
    return n_internal_edges / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def reference_louvain(edges: set[tuple]) -> dict:
    """Return each node's community, visiting nodes in order until modularity stops improving."""
    community = {node: node for edge in edges for node in edge}
    while True:
        graph = defaultdict(Counter)
        for a, b in sorted(edges):
            graph[community[a]][community[b]] += 1
            graph[community[b]][community[a]] += 1
        merged = _move_nodes(graph, 2 * len(edges))
        if len(set(merged.values())) == len(graph):
            return community
        community = {node: merged[previous] for node, previous in community.items()}


def _move_nodes(graph: dict, total_degree: int) -> dict:
    community = {node: node for node in sorted(graph)}
    volumes = {node: graph[node].total() for node in graph}
    moved = True
    while moved:
        moved = False
        for node, current in community.items():
            degree, community_weights = graph[node].total(), Counter({current: 0})
            volumes[current] -= degree
            for neighbour, weight in graph[node].items():
                community_weights[community[neighbour]] += weight * (neighbour != node)
            gains = {
                c: weight * total_degree - degree * volumes[c]
                for c, weight in community_weights.items()
            }
            community[node] = best = max(gains, key=gains.get)
            volumes[best] += degree
            moved |= best != current
    return community
