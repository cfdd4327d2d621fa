"""Brute-force reference implementations of the clustering metrics, using pairwise distances."""

import numpy as np

POINTS_SCHEMA = "point_id bigint, features array<double>, cluster_id int"


def make_blobs(
    sizes: list[int], dimension: int = 2, apart: float = 2.0, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Generate overlapping Gaussian clusters and return (vectors, labels)."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    centers = rng.normal(0, apart, (len(sizes), dimension))
    return centers[labels] + rng.normal(0, 1, (len(labels), dimension)), labels


def to_point_rows(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    return list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        np.square(left[:, axis, None] - right[None, :, axis])
        for axis in range(left.shape[1])
    )


def silhouette_scores(
    vectors: np.ndarray, labels: np.ndarray, squared: bool = True
) -> np.ndarray:
    cluster_ids = np.unique(labels)
    power = 1 if squared else 0.5
    mean_distances = np.column_stack(
        [
            (squared_distances(vectors, vectors[labels == cluster_id]) ** power).mean(
                axis=1
            )
            for cluster_id in cluster_ids
        ]
    )
    is_own_cluster = labels[:, None] == cluster_ids
    a = mean_distances[is_own_cluster]
    b = np.where(is_own_cluster, np.inf, mean_distances).min(axis=1)
    return np.divide(b - a, np.maximum(a, b), out=np.zeros(len(a)), where=a != b)


def within_cluster_sum_of_squares(vectors: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        vectors[labels == cluster_id].var(axis=0).sum() * (labels == cluster_id).sum()
        for cluster_id in np.unique(labels)
    )
