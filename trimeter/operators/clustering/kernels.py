"""Vectorized distance kernels between one Arrow batch of points and the centres, using matrix products.

Spark interprets array lambdas one element at a time, which for 40 clusters in 24 dimensions is about twenty
times slower than this. The module imports only NumPy and Arrow and is pickled by value for the executors.
Matrices have one column per vector.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of distances computed per block, sized to fit in a core's cache.
BLOCK_CELLS = 1 << 16

# With many centres, a block grows to hold enough points for an efficient matrix product, up to 32 MB.
MIN_BLOCK_POINTS = 128
MAX_BLOCK_CELLS = 1 << 22


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one column per vector."""
    if (
        vectors.null_count
        or pc.any(pc.not_equal(pc.list_value_length(vectors), dimension)).as_py()
    ):
        raise ValueError(f"every vector must have {dimension} entries")
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, dimension).T.copy()


def group_row_indices(keys: Sequence[pa.Array], n_rows: int) -> dict[tuple, np.ndarray]:
    """Map each combination of key values to its row indices, in ascending order."""
    if not keys:
        return {(): np.arange(n_rows)} if n_rows else {}
    key_names = [f"key{index}" for index in range(len(keys))]
    indexed = pa.table([*keys, np.arange(n_rows)], [*key_names, "row"])
    groups = indexed.group_by(key_names, use_threads=False).aggregate([("row", "list")])
    key_values = zip(*(groups[name].to_pylist() for name in key_names))
    return {
        key: rows.values.to_numpy() for key, rows in zip(key_values, groups["row_list"])
    }


class CentreArrays:
    """NumPy representation of a centres table, which must be sorted by label within each ``by`` group."""

    def __init__(self, centres: pa.Table, dimension: int, by: Sequence[str]):
        self.groups = group_row_indices([centres[key] for key in by], centres.num_rows)
        self.labels = pc.unique(centres["cluster_id"]).sort()
        self.codes = self._encode(centres["cluster_id"])
        self.centroids = as_matrix(centres["centroid"], dimension)
        self.weights = np.asarray(centres["weight"])
        self.offsets = np.asarray(centres["offset"])
        self.contenders = {
            key: self._without_surplus_copies(rows) for key, rows in self.groups.items()
        }

    def compare(
        self, features: pa.Array, labels: pa.Array, keys: Sequence[pa.Array]
    ) -> tuple[pa.Array, ...]:
        """Return each point's distance to its own centre, and the nearest other centre's distance and row index."""
        points = as_matrix(features, len(self.centroids))
        codes = self._encode(labels)
        own, nearest = np.full((2, len(codes)), -1)
        a, b = np.zeros((2, len(codes)))
        for key, rows in group_row_indices(keys, len(codes)).items():
            if (centres := self.groups.get(key)) is not None:
                group_points = points.take(rows, axis=1)
                group_codes = codes[rows]
                match = centres.take(
                    np.searchsorted(self.codes[centres], group_codes), mode="clip"
                )
                own[rows] = group_own = np.where(
                    self.codes[match] == group_codes, match, -1
                )
                a[rows] = self._distances(group_points, match)
                b[rows], nearest[rows] = self._nearest_other(
                    group_points, group_own, self.contenders[key]
                )
        return (
            pa.array(a, mask=own < 0),
            pa.array(b, mask=nearest < 0),
            pa.array(nearest, mask=nearest < 0),
        )

    def _nearest_other(
        self, points: np.ndarray, own: np.ndarray, centres: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distance and row index of each point's nearest centre, excluding its own.

        The expansion |x|^2 - 2x.c + |c|^2 takes one matrix product but loses precision, so it is only used to select
        the candidates within its error bound of the minimum. Their distances are then computed exactly.
        """
        centroids = self.centroids[:, centres]
        weights = self.weights[centres]
        sentinel = len(self.codes)
        origin = centroids[:, [weights.argmax()]]
        left = _centre_factor(centroids - origin) * weights[:, None]
        right = _point_factor(points - origin)
        left[:, -1] += self.offsets[centres]
        tolerance = (
            8
            * len(right)
            * np.finfo(float).eps
            * (right[-2] * weights.max() + left[:, -1].max())
        )
        min_distances = np.full(len(own), np.inf)
        nearest = np.full(len(own), sentinel)
        for block in _blocks(len(own), len(centres)):
            approx = left @ right[:, block]
            is_own = centres[:, None] == own[block]
            np.putmask(approx, is_own, np.inf)
            flat_indices = np.flatnonzero(
                ~(is_own | (approx > approx.min(axis=0) + tolerance[block]))
            )
            centre_indices = flat_indices // approx.shape[1]
            rows = flat_indices - centre_indices * approx.shape[1] + block.start
            candidates = centres[centre_indices]
            distances = self._distances(points.take(rows, axis=1), candidates)
            np.minimum.at(min_distances, rows, distances)
            np.minimum.at(
                nearest,
                rows,
                np.where(distances == min_distances[rows], candidates, sentinel),
            )
        return min_distances, np.where(nearest == sentinel, -1, nearest)

    def _without_surplus_copies(self, centres: np.ndarray) -> np.ndarray:
        """Deduplicate identical centres, keeping the first two of each.

        Only the first can be a point's nearest other centre, or the second if the first is the point's own.
        """
        terms = np.column_stack(
            [self.centroids[:, centres].T, self.weights[centres], self.offsets[centres]]
        )
        group_ids = np.unique(terms, axis=0, return_inverse=True)[1].ravel()
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.arange(len(order)) - np.searchsorted(
            group_ids[order], group_ids[order]
        )
        return centres[order[rank_in_group < 2]]

    def _distances(self, points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        diffs = self.centroids.take(centres, axis=1)
        diffs -= points
        return (
            self.weights[centres] * np.square(diffs, out=diffs).sum(axis=0)
            + self.offsets[centres]
        )

    def _encode(self, labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.asarray(pc.index_in(labels, self.labels).fill_null(-1))


def compute_sample_distances(
    blocks: Iterable[pa.Table], features: pa.Array, labels: pa.Array, dimension: int
) -> list[pa.Array]:
    """Compute Euclidean ``a`` and ``b`` from rows holding a ``target`` cluster's sample ``vectors`` and ``weights``.

    The mean distance to a sample lies between the distance to its centroid and the root mean square distance. A point
    is therefore only compared with its own cluster and those whose lower bound is below the smallest upper bound.
    """
    points = as_matrix(features, dimension)
    a = np.full(len(labels), np.nan)
    b = np.full(len(labels), np.inf)
    for block in blocks:
        own_indices = np.asarray(
            pc.index_in(labels, block["target"].combine_chunks()).fill_null(-1)
        )
        samples = [
            _WeightedSample(
                as_matrix(vectors.values, dimension), np.asarray(weights.values)
            )
            for vectors, weights in zip(block["vectors"], block["weights"])
        ]
        for index, sample in enumerate(samples):
            np.minimum(
                b,
                np.sqrt(sample.squared_gaps(points) + sample.variance),
                out=b,
                where=own_indices != index,
            )
        for index, sample in enumerate(samples):
            is_own = own_indices == index
            is_candidate = (own_indices != index) & (
                sample.squared_gaps(points) < b * b
            )
            a[is_own] = sample.mean_distances(points[:, is_own])
            b[is_candidate] = np.minimum(
                b[is_candidate], sample.mean_distances(points[:, is_candidate])
            )
    return [pa.array(a, mask=np.isnan(a)), pa.array(b, mask=np.isinf(b))]


class _WeightedSample:
    def __init__(self, vectors: np.ndarray, weights: np.ndarray):
        self._origin = vectors[:, :1]
        self._weights = weights / weights.sum()
        self._factor = _centre_factor(vectors - self._origin)
        self._centroid = (
            self._origin + (vectors - self._origin) @ self._weights[:, None]
        )
        self.variance = self._weights @ self.squared_gaps(vectors)

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        return np.square(points - self._centroid).sum(axis=0)

    def mean_distances(self, points: np.ndarray) -> np.ndarray:
        right = _point_factor(points - self._origin)
        means = np.empty(points.shape[1])
        for block in _blocks(len(means), len(self._weights)):
            distances = self._factor @ right[:, block]
            means[block] = self._weights @ np.sqrt(
                np.abs(distances, out=distances), out=distances
            )
        return means


def _centre_factor(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            -2 * vectors.T,
            np.ones(vectors.shape[1]),
            np.einsum("ij,ij->j", vectors, vectors),
        ]
    )


def _point_factor(vectors: np.ndarray) -> np.ndarray:
    """Return the matrix that, left-multiplied by a ``_centre_factor``, gives squared distances (one row per centre)."""
    return np.vstack(
        [vectors, np.einsum("ij,ij->j", vectors, vectors), np.ones(vectors.shape[1])]
    )


def _blocks(n_points: int, n_centres: int) -> list[slice]:
    block_size = max(
        BLOCK_CELLS // n_centres, min(MIN_BLOCK_POINTS, MAX_BLOCK_CELLS // n_centres), 1
    )
    return [
        slice(start, start + block_size) for start in range(0, n_points, block_size)
    ]
