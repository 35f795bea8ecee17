"""The in-memory part of a vector index: balanced cluster centroids and their neighbour graph.

Maximum inner product search is reduced to nearest neighbour search on a unit sphere with one extra
dimension. Vectors are scaled and lifted onto the sphere, while queries have a zero in the extra
dimension (Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 8
_NEAR_LINKS, _FAR_LINKS = 16, 3
_MAX_CELLS_PER_CHUNK = 2**21
_MIN_DISTANCE = 1e-6


def chunk_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Split `n_rows` rows into slices that bound the size of a matrix with `n_cols` columns."""
    step = _MAX_CELLS_PER_CHUNK // max(n_cols, 1) + 1
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


@dataclass(frozen=True)
class CentroidGraph:
    """Unit-norm `centroids`, their adjacency lists (`links`) and the max vector norm (`radius`)."""

    centroids: np.ndarray
    links: np.ndarray
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, radius: float, n_lists: int) -> "CentroidGraph":
        """Partition a sample into equal-sized clusters. Nearby clusters tend to get nearby ids."""
        rng = np.random.default_rng(0)
        centres = np.array(
            _balanced_bisecting_kmeans(
                _lift_to_unit_sphere(sample, radius), min(n_lists, len(sample)), rng
            )
        )
        centroids = centres[
            np.sort(np.unique(centres.round(9), axis=0, return_index=True)[1])
        ]
        n_centroids = len(centroids)
        cosines = (
            centroids[chunk] @ centroids.T
            for chunk in chunk_slices(n_centroids, n_centroids)
        )
        near_links = [_nearest_indices(block, _NEAR_LINKS + 1) for block in cosines]
        # Ring links keep the graph connected, and random links let a search escape dense regions.
        ring_links = np.roll(np.arange(n_centroids), 1)
        far_links = rng.integers(n_centroids, size=(n_centroids, _FAR_LINKS))
        return cls(
            centroids,
            np.column_stack([np.concatenate(near_links), ring_links, far_links]),
            radius,
        )

    def assign(self, vectors: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Return each vector's posting list ids, nearest first, with -1 for pruned candidates.

        A boundary vector is replicated to lists within `ratio` times the nearest distance. A
        candidate list is pruned if it is closer to an already assigned list than to the vector.
        """
        assignments = []
        for chunk in chunk_slices(
            len(vectors), len(self.centroids) + replicas * vectors.shape[1]
        ):
            cosines = (
                _lift_to_unit_sphere(vectors[chunk], self.radius) @ self.centroids.T
            )
            list_ids = _nearest_indices(cosines, replicas)
            cosines = np.take_along_axis(cosines, list_ids, axis=1)
            assigned = _cosine_to_distance(cosines) <= ratio * _cosine_to_distance(
                cosines[:, :1]
            )
            centroid_cosines = self.centroids[list_ids] @ self.centroids[
                list_ids
            ].transpose(0, 2, 1)
            for rank in range(1, list_ids.shape[1]):
                occluded = assigned[:, :rank] & (
                    centroid_cosines[:, rank, :rank] > cosines[:, rank, None]
                )
                assigned[:, rank] &= ~occluded.any(axis=1)
            assignments.append(np.where(assigned, list_ids, -1))
        return np.concatenate(assignments)

    def distances(
        self, query: np.ndarray, list_ids: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        return _cosine_to_distance(
            self.centroids[list_ids, :-1] @ (query / np.linalg.norm(query))
        )

    def search(
        self,
        query: np.ndarray,
        ratio: float,
        beam_width: int,
        list_sizes: np.ndarray,
        min_candidates: int,
    ) -> np.ndarray:
        """Find the posting lists within `ratio` times the nearest distance using beam search.

        The search expands those lists and the `beam_width` nearest ones seen so far. More lists
        are included if needed for their `list_sizes` to sum to at least `min_candidates`.
        """
        n_centroids = len(self.centroids)
        visited = np.zeros(n_centroids, bool)
        expanded = np.zeros(n_centroids, bool)
        list_ids = np.zeros(0, int)
        distances = np.zeros(0)
        new_ids = np.arange(0, n_centroids, math.isqrt(n_centroids))
        while True:
            visited[new_ids] = True
            distances = np.append(distances, self.distances(query, new_ids))
            order = np.argsort(distances, kind="stable")
            list_ids = np.append(list_ids, new_ids)[order]
            distances = distances[order]
            n_within_ratio = np.searchsorted(distances, ratio * distances[0], "right")
            n_probe = max(
                n_within_ratio,
                np.searchsorted(np.cumsum(list_sizes[list_ids]), min_candidates) + 1,
            )
            beam = list_ids[: max(n_probe, beam_width)]
            if not len(
                frontier := beam[~expanded[beam]][: max(beam_width, n_probe // 2)]
            ):
                return list_ids[:n_probe]
            expanded[frontier] = True
            neighbours = self.links[frontier].ravel()
            new_ids = np.unique(neighbours[~visited[neighbours]])


def _lift_to_unit_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_DISTANCE**2))


def _nearest_indices(cosines: np.ndarray, k: int) -> np.ndarray:
    k = min(k, cosines.shape[1])
    top_k = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
    return np.take_along_axis(
        top_k, np.argsort(-np.take_along_axis(cosines, top_k, 1), axis=1), 1
    )


def _balanced_bisecting_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return `k` centroids by recursively bisecting the points with size-constrained 2-means."""
    if k == 1:
        centre = points.mean(axis=0)
        return [centre / (np.linalg.norm(centre) or 1)]
    split_index = len(points) * (k // 2) // k
    direction = rng.standard_normal(points.shape[1])
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _balanced_bisecting_kmeans(left, k // 2, rng) + _balanced_bisecting_kmeans(
        right, k - k // 2, rng
    )
