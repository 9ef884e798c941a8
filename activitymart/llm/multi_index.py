"""Codebooks for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised independently, and a pair of centroids defines a cell. The
distance from a query to a centroid is their negated inner product, so the distance to a cell is the
sum of the distances to its two centroids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_KMEANS_STEPS = 12
_SAMPLE_QUERIES = 256
_POINTS_PER_MATMUL = 4096


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _POINTS_PER_MATMUL + 1)
    return np.concatenate(
        [np.argmax(batch @ centroids.T - half_sq_norms, axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


@dataclass(frozen=True)
class Codebooks:
    """Centroids for both subvectors. Centroids ``i`` and ``j`` form cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Fit both codebooks with k-means. The sample must be in random order."""
        return cls(
            *(
                _fit_kmeans(subvectors, n_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_subvectors(vectors)
        return _nearest_centroids(first, self.first) * len(
            self.second
        ) + _nearest_centroids(second, self.second)

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = _split_subvectors(query)
        return -(self.first @ first), -(self.second @ second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by increasing distance. The heap holds only the search frontier."""
        first_dists, second_dists = self._distances(query)
        rows = np.argsort(first_dists, kind="stable")
        columns = np.argsort(second_dists, kind="stable")
        row_dists = first_dists[rows].tolist()
        column_dists = second_dists[columns].tolist()
        rows = (rows * len(self.second)).tolist()
        columns = columns.tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heappop(frontier)
            yield rows[row] + columns[column]
            if column + 1 < len(column_dists):
                heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )
            if column == 0 and row + 1 < len(row_dists):
                heappush(frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def share_for_recall(self, sample: np.ndarray, k: int, recall: float) -> float:
        """Estimate the fraction of entries a query must scan to reach ``recall`` for its top ``k``.

        Recall is measured against a brute-force search of the sample. Neighbours in the full table
        are closer than those in a sample, so the estimate is conservative.
        """
        k = min(k, len(sample) - 1)
        if recall >= 1 or k < 1:
            return 1.0
        rows, columns = np.divmod(self.cells(sample), len(self.second))
        scan_counts = []
        for query_index, query in enumerate(
            sample[-_SAMPLE_QUERIES:], -min(_SAMPLE_QUERIES, len(sample))
        ):
            scores = sample @ query
            scores[query_index] = -np.inf
            first_dists, second_dists = self._distances(query)
            cell_dists = first_dists[rows] + second_dists[columns]
            neighbour_dists = cell_dists[np.argpartition(scores, -k)[-k:]]
            scan_counts += list(
                np.searchsorted(np.sort(cell_dists), neighbour_dists, side="right")
            )
        return float(np.quantile(scan_counts, recall)) / len(sample)
