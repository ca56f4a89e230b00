"""Detect large cliques of near-duplicate vectors using the triangle inequality.

Any two vectors within half the threshold angle of the same axis are linked. The vectors in such a
cone form a clique, so their links can be counted without pairwise comparisons. A vector more than
1.5 times the threshold angle from the axis cannot link to any of them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Each clique needs at least 32 of at most 8,192 sampled vectors, which caps the number of cliques at 256.
_SAMPLE_ROWS, _MIN_SIGHTINGS = 8192, 32
_N_TRIALS = 1024
# Allows for rounding error in single-precision cosine similarities.
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Cliques:
    """Cones around the unit vectors ``axes``, where vectors at most ``angle`` radians apart are linked."""

    axes: np.ndarray
    angle: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> Cliques:
        """Find dense cones in a randomly ordered sample of unit vectors."""
        angle = math.acos(min_cosine)
        axes = sample[:0]
        unassigned = sample[:_SAMPLE_ROWS]
        for candidate in sample[:_N_TRIALS]:
            neighbours = unassigned[unassigned @ candidate >= min_cosine]
            if len(neighbours) < _MIN_SIGHTINGS:
                continue
            centroid = neighbours.mean(axis=0, keepdims=True)
            cone = cls(centroid / np.linalg.norm(centroid), angle)
            is_inside = cone.number_of(unassigned) == 0
            if is_inside.sum() >= _MIN_SIGHTINGS:
                axes = np.vstack([axes, cone.axes])
                unassigned = unassigned[~is_inside]
        return cls(axes, angle)

    def number_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the last clique containing each unit vector, or -1 if there is none."""
        is_inside = vectors @ self.axes.T >= math.cos(self.angle / 2) + _TOLERANCE
        return np.where(is_inside, np.arange(len(self.axes)), -1).max(
            axis=1, initial=-1
        )

    def in_reach(self, vectors: np.ndarray) -> np.ndarray:
        """Return an (n_vectors, n_cliques) mask of whether each unit vector could link to a member of each clique."""
        return vectors @ self.axes.T >= math.cos(1.5 * self.angle) - _TOLERANCE

    def thin_out(self, vectors: np.ndarray) -> np.ndarray:
        """Return the unit vectors outside all cliques, plus each clique's axis in place of its members."""
        return np.vstack([vectors[self.number_of(vectors) < 0], self.axes])
