"""Coarse quantiser for an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Each vector is split into two subvectors, each with its own codebook. A *cell* is a pair of centroids, so K centroids
per codebook give K^2 cells. The distance from a query to a cell is the sum of the two subvector distances, defined
here as negated inner products.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_KMEANS_ITERATIONS = 12
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class Quantiser:
    codebooks: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Quantiser":
        """Fit one k-means codebook per subspace. The rows of ``sample`` must be in random order."""
        return cls(
            tuple(
                _k_means(subvectors, num_centroids)
                for subvectors in _split_subvectors(sample)
            )
        )

    @property
    def centroids(self) -> int:
        return len(self.codebooks[0])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        row_codes, col_codes = map(
            _nearest_centroids, _split_subvectors(vectors), self.codebooks
        )
        return row_codes * self.centroids + col_codes

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing distance from ``query``. The heap holds only neighbours of visited cells."""
        distances = [
            -codebook @ subvector
            for codebook, subvector in zip(self.codebooks, _split_subvectors(query))
        ]
        row_codes, col_codes = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
        num_centroids = self.centroids
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, col = heappop(frontier)
            yield row_codes[row] * num_centroids + col_codes[col]
            if col + 1 < num_centroids:
                heappush(frontier, (row_dists[row] + col_dists[col + 1], row, col + 1))
            if col == 0 and row + 1 < num_centroids:
                heappush(frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _BATCH_ROWS + 1)
    return np.concatenate(
        [(half_squared_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, count: int) -> np.ndarray:
    centroids = points[np.arange(count) % len(points)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(assignments, minlength=count)[:, None]
        np.add.at(cluster_sums, assignments, points)
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
