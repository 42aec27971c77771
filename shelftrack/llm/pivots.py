"""Partition the unit sphere into Voronoi cells around pivots to prune neighbor searches.

For unit vectors, a cosine similarity of at least c is equivalent to a Euclidean distance of at most
sqrt(2 - 2c), so a cosine similarity search is a range search in a metric space.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Every bound is relaxed by this margin, which far exceeds the floating-point error in a distance.
_TOLERANCE = 1e-6


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so its squared values neither overflow nor all underflow."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row."""
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class Pivots:
    """Unit vectors defining Voronoi cells; ``reach`` is the maximum distance between neighbors."""

    centres: np.ndarray
    reach: float

    @classmethod
    def among(cls, sample: np.ndarray, threshold: float) -> "Pivots":
        """Greedily select pivots from a sample of unit vectors.

        A vector is selected only if its cosine similarity to every earlier pivot is below
        ``threshold``, which avoids splitting tight clusters across cells.
        """
        is_pivot = np.ones(len(sample), bool)
        for index, vector in enumerate(sample):
            if is_pivot[index]:
                is_pivot[index + 1 :] &= sample[index + 1 :] @ vector < threshold
        return cls(sample[is_pivot], math.sqrt(2 - 2 * threshold))

    def homes(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell id of each point's nearest pivot and the distance to that pivot."""
        similarities = points @ self.centres.T
        return similarities.argmax(axis=1), chord_distance(similarities.max(axis=1))

    @property
    def core_radius(self) -> float:
        """Radius around a pivot within which any two points are guaranteed to be neighbors."""
        return self.reach / 2 - _TOLERANCE

    def visits(
        self, points: np.ndarray, assigned_cells: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a point-by-cell mask of where each point must be replicated to find neighbors.

        By the triangle inequality, a cell can contain a neighbor only if the point is within
        ``reach`` of both the cell's bounding ball and the hyperplane bisecting the two pivots.
        Replication between any two cells is one-way, so each pair is compared at most once.
        """
        similarities = points @ self.centres.T
        cell_ids = np.arange(len(radii))
        assigned_cells = assigned_cells[:, None]
        margin = np.take_along_axis(similarities, assigned_cells, axis=1) - similarities
        near_plane = (
            margin <= self.reach * self._spacing[assigned_cells[:, 0]] + _TOLERANCE
        )
        near_ball = chord_distance(similarities) <= radii + self.reach + _TOLERANCE
        can_replicate = np.where(
            (assigned_cells + cell_ids) % 2,
            assigned_cells < cell_ids,
            assigned_cells > cell_ids,
        )
        return near_plane & near_ball & can_replicate

    @cached_property
    def _spacing(self) -> np.ndarray:
        return chord_distance(self.centres @ self.centres.T)
