"""Brute-force reference implementations for validating the distributed clustering algorithms."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np


def pairwise_distances(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(points_b - point, axis=1) for point in points_a])


def nearest_center(points: np.ndarray, centers) -> np.ndarray:
    return pairwise_distances(np.array(centers), points).argmin(axis=0)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def best_kmeans(points: np.ndarray, k: int, restarts: int, seed: int = 0) -> np.ndarray:
    """Run k-means++ ``restarts`` times and return the labels with the lowest inertia."""
    rng, labelings = np.random.default_rng(seed), []
    for _ in range(restarts):
        centers = [points[rng.integers(len(points))]]
        while len(centers) < k:
            sq_distances = (
                pairwise_distances(np.array(centers), points).min(axis=0) ** 2
            )
            centers.append(
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())]
            )
        labels, prev_labels = nearest_center(points, centers), None
        while not np.array_equal(labels, prev_labels):
            labels, prev_labels = (
                nearest_center(points, cluster_means(points, labels)),
                labels,
            )
        labelings.append(labels)
    return min(labelings, key=lambda labels: sum_of_squares(points, labels))


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    cluster_ids = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(cluster_ids)
    scores = np.zeros(len(points))
    for i, (point, cluster_id) in enumerate(zip(points, cluster_ids, strict=True)):
        dist_sums = np.bincount(cluster_ids, np.linalg.norm(points - point, axis=1))
        intra = dist_sums[cluster_id] / max(sizes[cluster_id] - 1, 1)
        inter = np.delete(dist_sums / sizes, cluster_id).min()
        if sizes[cluster_id] > 1 and max(intra, inter) > 0:
            scores[i] = (inter - intra) / max(intra, inter)
    return scores


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    centers = cluster_means(points, labels)
    scatter = [
        np.linalg.norm(points[labels == label] - center, axis=1).mean()
        for label, center in zip(np.unique(labels), centers, strict=True)
    ]
    center_distances = pairwise_distances(centers, centers) + np.diag(
        np.full(len(centers), np.inf)
    )
    return (np.add.outer(scatter, scatter) / center_distances).max(axis=1).mean()


def adjusted_rand(labels_a: np.ndarray, labels_b: np.ndarray) -> float:
    pair_indices = np.triu_indices(len(labels_a), 1)
    a, b = (
        np.equal.outer(labels, labels)[pair_indices] for labels in (labels_a, labels_b)
    )
    expected_index = a.mean() * b.mean()
    return ((a & b).mean() - expected_index) / (
        (a.mean() + b.mean()) / 2 - expected_index
    )


def dbscan(
    points: np.ndarray, eps: float, min_points: int
) -> list[tuple[int | None, str]]:
    """Return each point's cluster label and role. ``points`` must be sorted by ID."""
    distances = pairwise_distances(points, points)
    is_neighbor = distances <= eps
    is_core = is_neighbor.sum(axis=1) >= min_points
    if not is_core.any():
        return [(None, "noise")] * len(points)
    labels = np.full(len(points), -1)
    for start in np.flatnonzero(is_core):
        frontier = np.arange(len(points)) == start
        label = labels.max() + 1
        while (frontier := frontier & is_core & (labels < 0)).any():
            labels[frontier] = label
            frontier = is_neighbor[frontier].any(axis=0)
    is_border = ~is_core & is_neighbor[:, is_core].any(axis=1)
    for targets, sources in (
        (is_border, is_core),
        (~is_core & ~is_border, is_core | is_border),
    ):
        labels[targets] = labels[sources][
            distances[targets][:, sources].round(9).argmin(axis=1)
        ]
    roles = np.select([is_core, is_border], ["core", "border"], "noise")
    return list(zip(labels.tolist(), roles.tolist(), strict=True))


def ward(distances: dict[tuple[str, str], float]) -> list[tuple[str, str, float, int]]:
    """Return the Ward linkage merges, given the distance for every sorted pair of leaf names."""
    distances, merges = dict(distances), []
    sizes = {name: 1 for pair in distances for name in pair}
    while len(sizes) > 1:
        a, b = min(
            combinations(sorted(sizes), 2), key=lambda pair: round(distances[pair], 9)
        )
        for c in sizes.keys() - {a, b}:
            pair_ac, pair_bc = (tuple(sorted((cluster, c))) for cluster in (a, b))
            weighted_sq_sum = (
                (sizes[a] + sizes[c]) * distances[pair_ac] ** 2
                + (sizes[b] + sizes[c]) * distances[pair_bc] ** 2
                - sizes[c] * distances[a, b] ** 2
            )
            distances[pair_ac] = math.sqrt(
                weighted_sq_sum / (sizes[a] + sizes[b] + sizes[c])
            )
        sizes[a] += sizes.pop(b)
        merges.append((a, b, distances[a, b], sizes[a]))
    return merges
