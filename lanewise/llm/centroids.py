"""Balanced clustering on the unit sphere, and a proximity graph for approximate nearest-centroid search.

This is the part of the index in :mod:`lanewise.llm.neighbours` that every task keeps in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from lanewise.llm.corpus import positions_in_runs, run_start_mask

_POINTS_AT_ONCE = 1024
_SPLIT_STEPS = 4
_REFINEMENTS = 6
_PRICE_STEP = 0.3
# Exceeds any distance on the unit sphere, so a single composite key sorts by point and then by distance.
_SENTINEL_DISTANCE = 4


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each point to unit length. Zero vectors are left unchanged."""
    scaled = points / np.maximum(
        np.abs(points).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def rowwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between corresponding rows of two arrays."""
    diffs = left - right
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _chunks(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _POINTS_AT_ONCE + 1)


def _bisect_balanced_clusters(points: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Yield ``count`` balanced clusters by bisecting k-means, sizing each side in proportion to its cluster count."""
    if count == 1:
        yield points
        return
    split_index = len(points) * (count // 2) // count
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _bisect_balanced_clusters(low, count // 2)
    yield from _bisect_balanced_clusters(high, count - count // 2)


def fit_balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Fit centroids of similarly sized clusters: initialise by bisection, then refine with size-penalised k-means."""
    centroids = l2_normalize(
        np.array(
            [
                cluster.mean(axis=0)
                for cluster in _bisect_balanced_clusters(points, count)
            ]
        )
    )
    penalties, chunks = np.zeros(count), _chunks(points)
    for _ in range(_REFINEMENTS):
        labels = np.concatenate(
            [(chunk @ centroids.T - penalties).argmax(axis=1) for chunk in chunks]
        )
        sizes = np.bincount(labels, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = l2_normalize(sums[sizes > 0])
        variance = np.bincount(
            labels, rowwise_distances(points, centroids[labels]) ** 2, count
        ) / np.maximum(sizes, 1)
        penalties += (
            _PRICE_STEP * variance / points.shape[1] * (sizes * count / len(points) - 1)
        )
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours and, for connectivity, to those at power-of-two offsets.

    Single precision is sufficient for selecting posting lists and halves the memory read during a search.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray, degree: int) -> CentroidGraph:
        count, degree = len(centroids), min(degree + 1, len(centroids))
        chunks = _chunks(centroids)
        nearest = [
            np.argpartition(-chunk @ centroids.T, degree - 1, axis=1)[:, :degree].copy()
            for chunk in chunks
        ]
        skip_links = (
            np.arange(count)[:, None] + (1 << np.arange(count.bit_length()))
        ) % count
        return cls(
            centroids.astype(np.float32),
            np.hstack([np.concatenate(nearest), skip_links]).astype(np.int32),
        )

    def within(
        self, points: np.ndarray, ratio: float, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point, centroid, distance) arrays within ``ratio`` times each point's minimum distance.

        Each point's results are sorted nearest first. All points are searched in one batch. A centroid is expanded
        if it is among the ``beam_width`` nearest so far or within the ratio, so the search widens automatically
        where many centroids are roughly equidistant.
        """
        return self._walk(points, ratio, beam_width, follow_ratio=ratio)

    def homes(
        self, points: np.ndarray, ratio: float, beam_width: int, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest centroid, and boundary points to up to ``limit`` within ``ratio``.

        Return (point, centroid) arrays. A candidate is skipped if it is closer to an already assigned centroid than
        to the point, because a search that reads its posting list will also read the assigned centroid's.
        """
        point, centroid, distance = self._walk(
            points, ratio, beam_width, follow_ratio=0
        )
        assignments = []
        latest = np.zeros(len(points), np.int64)
        for _ in range(limit):
            is_first = run_start_mask(point)
            assignments.append((point[is_first], centroid[is_first]))
            latest[point[is_first]] = centroid[is_first]
            keep = ~is_first & (
                rowwise_distances(
                    self.centroids[centroid], self.centroids[latest[point]]
                )
                >= distance
            )
            point = point[keep]
            centroid = centroid[keep]
            distance = distance[keep]
        return tuple(map(np.concatenate, zip(*assignments)))

    def _walk(
        self, points: np.ndarray, ratio: float, beam_width: int, follow_ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Run beam search on integer-encoded (point, centroid) pairs, pruning those beyond their point's ``radius``."""
        count, points = len(self.centroids), points.astype(self.centroids.dtype)
        seen, frontier = (
            np.zeros(len(points) * count, np.int32),
            np.arange(len(points)) * count,
        )
        pairs, distance, radius = (
            np.zeros(0, np.int64),
            np.zeros(0),
            np.full(len(points), np.inf),
        )
        seen[frontier] = 1
        while len(frontier):
            new_distance = np.concatenate(
                [self._measure(points, chunk) for chunk in _chunks(frontier)]
            )
            in_radius, n_prev = new_distance <= radius[frontier // count], len(pairs)
            pairs, distance = np.append(pairs, frontier[in_radius]), np.append(
                distance, new_distance[in_radius]
            )
            order = np.argsort(
                pairs // count * _SENTINEL_DISTANCE + distance, kind="stable"
            )
            pairs, distance = pairs[order], distance[order]
            rank = positions_in_runs(pairs // count)
            follow_radius = follow_ratio * _nearest_distances(distance, rank)
            is_beam_end = rank == beam_width - 1
            radius[pairs[is_beam_end] // count] = np.maximum(
                distance[is_beam_end], follow_radius[is_beam_end]
            )
            keep = (rank < beam_width) | (distance <= follow_radius)
            frontier = np.concatenate(
                [
                    self._follow(chunk, seen)
                    for chunk in _chunks(pairs[keep & (order >= n_prev)])
                ]
            )
            pairs, distance = pairs[keep], distance[keep]
        within_ratio = distance <= ratio * _nearest_distances(
            distance, positions_in_runs(pairs // count)
        )
        return *np.divmod(pairs[within_ratio], count), distance[within_ratio]

    def _measure(self, points: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        point, centroid = np.divmod(pairs, len(self.centroids))
        return rowwise_distances(
            points.take(point, axis=0), self.centroids.take(centroid, axis=0)
        )

    def _follow(self, pairs: np.ndarray, seen: np.ndarray) -> np.ndarray:
        """Return unvisited neighbouring pairs and mark them in ``seen``, deduplicating by last write wins."""
        point, centroid = np.divmod(pairs, len(self.centroids))
        neighbours = (
            point[:, None] * len(self.centroids) + self.links[centroid]
        ).ravel()
        unseen = neighbours[seen[neighbours] == 0]
        seen[unseen] = visit_ids = np.arange(1, len(unseen) + 1, dtype=seen.dtype)
        return unseen[seen[unseen] == visit_ids]


def _nearest_distances(distance: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return each run's first distance, clamped to at least half the second to avoid zero for points on a centroid."""
    run_start = np.arange(len(rank)) - rank
    second_nearest = np.where(
        rank.take(run_start + 1, mode="clip") == 1,
        distance.take(run_start + 1, mode="clip"),
        0,
    )
    return np.maximum(
        np.maximum(distance[run_start], second_nearest / 2), np.finfo(float).eps
    )
