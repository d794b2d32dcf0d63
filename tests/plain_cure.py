"""Brute-force CURE clustering, used as a reference for the grid-based and distributed versions."""

import numpy as np


def reference_cure(
    points: dict[int, tuple], n_representatives: int, k: int = 7
) -> list[tuple]:
    """Cluster points keyed by id.

    Return ``(lowest point id, size, centroid, sorted representatives)`` for each cluster.
    """
    point_ids = sorted(points)
    xy = np.array([points[point_id] for point_id in point_ids], dtype=float).reshape(
        -1, 2
    )
    members = {row: [row] for row in range(len(point_ids))}
    representatives = np.full((len(point_ids), n_representatives, 2), np.inf)
    representatives[:, 0] = xy
    distances = np.hypot(*(xy[:, None] - xy).T)
    np.fill_diagonal(distances, np.inf)
    while len(members) > k:
        a, b = np.unravel_index(distances.argmin(), distances.shape)
        members[a] = sorted(members[a] + members.pop(b))
        cluster_points = xy[members[a]]
        centroid = cluster_points.mean(axis=0)
        selected = [cluster_points[np.hypot(*(cluster_points - centroid).T).argmax()]]
        while len(selected) < n_representatives:
            min_distances = np.min(
                [np.hypot(*(cluster_points - point).T) for point in selected], axis=0
            )
            if min_distances.max() <= 1e-9:
                break
            selected.append(cluster_points[min_distances.argmax()])
        shrunk = np.array(selected) + 0.5 * (centroid - selected)
        representatives[[a, b]] = distances[b] = distances[:, b] = np.inf
        distances[a] = distances[:, a] = np.min(
            [np.hypot(*(representatives - point).T) for point in shrunk], axis=(0, 1)
        )
        representatives[a, : len(shrunk)] = shrunk
    return [
        (
            point_ids[row],
            len(rows),
            tuple(xy[rows].mean(axis=0).tolist()),
            sorted(
                tuple(point)
                for point in representatives[row].tolist()
                if point[0] < np.inf
            ),
        )
        for row, rows in sorted(members.items())
    ]


def reference_local_cluster_rows(points: dict[int, tuple]) -> list[tuple]:
    return [
        (cluster_id, index, *point, size, *centroid)
        for cluster_id, size, centroid, representatives in reference_cure(points, 5)
        for index, point in enumerate(representatives)
    ]


def reference_model_rows(points: list[tuple]) -> list[tuple]:
    clusters = sorted(
        reference_cure(dict(enumerate(points)), 10), key=lambda cluster: cluster[2]
    )
    return [
        (cluster_id, index, *point, *centroid)
        for cluster_id, (_, _, centroid, representatives) in enumerate(clusters)
        for index, point in enumerate(representatives)
    ]


def reference_incremental_model_rows(files: list[dict[int, tuple]]) -> list[tuple]:
    model = []
    for points in files:
        model = reference_model_rows(
            [row[2:4] for row in model + reference_local_cluster_rows(points)]
        )
    return model
