"""An inverted multi-index: a grid whose cells are pairs of centroids, one per vector half.

See Babenko and Lempitsky, "The inverted multi-index", 2012. Two codebooks of k centroids give
k * k cells, so cells stay small while the codebooks grow with the square root of the data size.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_K_MEANS_STEPS = 8
_BLOCK_ROWS = 512
_NUM_CALIBRATION_QUERIES = 1024


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision. All-zero rows are unchanged."""
    tiny = np.finfo(np.float64).tiny
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True, initial=tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of cells to probe per query."""

    codebooks: tuple[np.ndarray, np.ndarray]
    n_visits: int = 1

    @property
    def width(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_centroids: int,
        min_cosine: float,
        target_recall: float,
    ) -> MultiIndex:
        """Train codebooks on unit vectors and calibrate the probe count for ``target_recall``.

        Recall is measured both on true neighbors found by brute force within the sample and on
        worst-case neighbors, generated by rotating each query by exactly the threshold angle.
        """
        rng = np.random.default_rng(0)
        halves = np.array_split(sample, 2, axis=1)
        index = cls(
            tuple(
                _fit_k_means(half, min(n_centroids, len(sample)), rng)
                for half in halves
            )
        )
        queries = sample[:_NUM_CALIBRATION_QUERIES]
        worst_case_probes = index._visits_for(
            queries, _rotate_randomly(queries, min_cosine, rng), target_recall
        )
        sample_probes = index._visits_for(
            *_sample_neighbor_pairs(sample, min_cosine, rng), target_recall
        )
        return replace(index, n_visits=max(worst_case_probes, sample_probes))

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ``n_visits`` nearest cells for each unit vector, its assigned cell first."""
        starts = range(0, len(vectors), _BLOCK_ROWS)
        return np.vstack(
            [self._traverse(vectors[start : start + _BLOCK_ROWS]) for start in starts]
        )

    def _traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over all inputs.

        Each half's centroids are sorted by distance. The frontier pairs each first-half centroid
        with the nearest second-half centroid not yet probed with it. Each step selects the
        frontier cell with the smallest distance.
        """
        centroid_ids, distances = [], []
        for half, codebook in zip(np.array_split(vectors, 2, axis=1), self.codebooks):
            centroid_dists = _distances(half, codebook)
            centroid_ids.append(np.argsort(centroid_dists, axis=1)[:, : self.n_visits])
            distances.append(
                np.take_along_axis(centroid_dists, centroid_ids[-1], axis=1)
            )
        first_dists = distances[0]
        second_dists = np.pad(distances[1], ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = first_dists + second_dists[:, :1]
        cursors = np.zeros(first_dists.shape, np.int64)
        rows, cells = np.arange(len(vectors)), []
        for _ in range(self.n_visits):
            first = frontier.argmin(axis=1)
            second = cursors[rows, first]
            cells.append(
                centroid_ids[0][rows, first] * len(self.codebooks[1])
                + centroid_ids[1][rows, second]
            )
            cursors[rows, first] += 1
            frontier[rows, first] = (
                first_dists[rows, first] + second_dists[rows, second + 1]
            )
        return np.stack(cells, axis=1).astype(np.int32)

    def _visits_for(
        self, queries: np.ndarray, neighbors: np.ndarray, target_recall: float
    ) -> int:
        """Return the minimum probe count that reaches ``target_recall`` on query-neighbor pairs."""
        if not len(queries):
            return 1
        neighbor_cells = replace(self, n_visits=1).nearest_cells(neighbors)
        n_cells = len(self.codebooks[0]) * len(self.codebooks[1])
        n_probes = 1
        while n_probes < n_cells:
            n_probes = min(4 * n_probes, n_cells)
            hits = (
                replace(self, n_visits=n_probes).nearest_cells(queries)
                == neighbor_cells
            )
            meets_recall = np.cumsum(hits.sum(axis=0)) >= target_recall * len(queries)
            if meets_recall.any():
                return int(meets_recall.argmax()) + 1
        return n_cells


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, omitting each point's constant squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_k_means(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    blocks = np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))
    for _ in range(_K_MEANS_STEPS):
        assignments = np.concatenate(
            [_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _sample_neighbor_pairs(
    sample: np.ndarray, min_cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the calibration queries with neighbors in the sample, and a random one for each."""
    queries, neighbors = [], []
    for start in range(0, min(len(sample), _NUM_CALIBRATION_QUERIES), 64):
        for query, is_neighbor in enumerate(
            sample[start : start + 64] @ sample.T >= min_cosine, start
        ):
            is_neighbor[query] = False
            if is_neighbor.any():
                queries.append(query)
                neighbors.append(rng.choice(np.flatnonzero(is_neighbor)))
    return sample[queries], sample[neighbors]
