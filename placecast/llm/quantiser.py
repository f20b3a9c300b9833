"""Cell assignment and probe ordering for an inverted multi-index (Babenko and Lempitsky, 2012)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 12


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with an equal-sized codebook per vector half. Cells are centroid pairs in row-major order."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, seed: int) -> "Quantiser":
        """Fit a separate k-means codebook to each half of the sample vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(
                _k_means(half, centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return (
            _nearest_centroids(first_half, self.first) * len(self.second)
            + _nearest_centroids(second_half, self.second)
        ).astype(np.int32)

    def cell_distances(self, query: np.ndarray) -> np.ndarray:
        """Return each cell's distance to the query: the sum of its two centroids' distances to the query halves."""
        return np.add.outer(*self._half_distances(query)).ravel()

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield cell ids, nearest first, at a cost that scales with the number consumed.

        Uses the multi-sequence algorithm: with both codebooks sorted by distance, cell distances are non-decreasing
        along every row and column, so the heap only needs the next cell of each active row.
        """
        (row_ids, row_distances), (column_ids, column_distances) = map(
            _sort_distances, self._half_distances(query)
        )
        num_centroids = len(column_ids)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = frontier[0]
            yield row_ids[row] * num_centroids + column_ids[column]
            if column + 1 < num_centroids:
                heapq.heapreplace(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            else:
                heapq.heappop(frontier)
            if column == 0 and row + 1 < num_centroids:
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )

    def _half_distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each centroid's distance (negative inner product) to the corresponding half of the query."""
        first_half, second_half = np.array_split(query, 2)
        return -(self.first @ first_half), -(self.second @ second_half)


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[
        rng.choice(len(points), num_clusters, replace=num_clusters > len(points))
    ]
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(points, centroids)
        cluster_sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(cluster_sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, cluster_sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
