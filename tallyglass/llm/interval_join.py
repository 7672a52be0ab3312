"""Similarity join of two blocks of sorted unit vectors, using recursive bisection and distance bounds.

An interval's hull consists of a bounding box over its leading principal coordinates and a bounding sphere around
its vectors. Two hulls give lower and upper bounds on the distance of every vector pair across their intervals.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyglass.arrays import from_list_array, parent_indices, to_list_array
from tallyglass.llm.vectors import to_matrix

HULL_COLUMNS = "low array<double>, high array<double>, centre array<double>, radius double, weight long"

# Safety margin for hull comparisons, well above any floating-point error.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ScaledVectors:
    """Valid non-zero vectors, scaled exactly by powers of two to avoid overflow, and their squared norms."""

    scaled: np.ndarray
    squares: np.ndarray
    is_usable: np.ndarray

    @classmethod
    def of(
        cls, embeddings: pa.Array | pa.ChunkedArray, dimension: int
    ) -> ScaledVectors:
        matrix, is_valid = to_matrix(embeddings, dimension)
        max_abs = np.abs(matrix).max(axis=1)
        is_usable = is_valid.copy()
        is_usable[is_valid] = max_abs > 0
        scaled = np.ldexp(matrix, -np.frexp(max_abs)[1][:, None])[max_abs > 0]
        return cls(scaled, np.einsum("rd,rd->r", scaled, scaled), is_usable)

    def units(self) -> np.ndarray:
        return self.scaled / np.sqrt(self.squares)[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.scaled[left]
            @ self.scaled[right].T
            / np.sqrt(np.outer(self.squares[left], self.squares[right]))
        )


@dataclass(frozen=True)
class Hulls:
    """Bounding volumes, one row per interval. ``weight`` is the interval's vector count, including duplicates."""

    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_points(
        cls, unit_vectors: np.ndarray, weights: np.ndarray, axes: np.ndarray
    ) -> Hulls:
        projected = unit_vectors @ axes
        return cls(
            projected, projected, unit_vectors, np.zeros(len(unit_vectors)), weights
        )

    @classmethod
    def from_arrow(cls, hulls: pa.StructArray) -> Hulls:
        *list_columns, radius, weight = hulls.flatten()
        matrices = (
            from_list_array(column)[0].reshape(len(hulls), -1)
            for column in list_columns
        )
        return cls(*matrices, radius.to_numpy(), weight.to_numpy())

    def to_arrow(self) -> pa.StructArray:
        columns = [
            (
                to_list_array(array.ravel(), np.arange(len(array) + 1) * array.shape[1])
                if array.ndim > 1
                else array
            )
            for array in vars(self).values()
        ]
        return pa.StructArray.from_arrays(columns, list(vars(self)))

    def __len__(self) -> int:
        return len(self.weight)

    def __getitem__(self, rows: np.ndarray) -> Hulls:
        return Hulls(*(array[rows] for array in vars(self).values()))

    def merged(self, starts: np.ndarray) -> Hulls:
        """Merge each run of consecutive intervals into one hull, given the runs' start indices."""
        weight = np.add.reduceat(self.weight, starts)
        centre = (
            np.add.reduceat(self.centre * self.weight[:, None], starts)
            / weight[:, None]
        )
        offsets = np.linalg.norm(
            self.centre - centre[parent_indices(np.append(starts, len(self)))], axis=1
        )
        low = np.minimum.reduceat(self.low, starts)
        high = np.maximum.reduceat(self.high, starts)
        return Hulls(
            low,
            high,
            centre,
            np.maximum.reduceat(offsets + self.radius, starts),
            weight,
        )

    def compare(self, other: Hulls, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return row-wise masks: where all pairs meet the cosine ``threshold``, and where bounds are inconclusive."""
        gaps = np.maximum(self.low - other.high, other.low - self.high).clip(0)
        centre_dists = np.linalg.norm(self.centre - other.centre, axis=1)
        radii = self.radius + other.radius
        min_dists = np.maximum(np.linalg.norm(gaps, axis=1), centre_dists - radii)
        max_dists = centre_dists + radii
        all_link = max_dists < cosine_to_distance(threshold) - _TOLERANCE
        return all_link, ~all_link & (
            min_dists <= cosine_to_distance(threshold) + _TOLERANCE
        )


def cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


class BlockJoin:
    """Join of one block with itself, or of two concatenated blocks.

    Links are counted and merged into a union-find forest as they are found, so pairs are never materialized.
    """

    def __init__(self, vectors: ScaledVectors, weights: np.ndarray, threshold: float):
        self._directions = vectors
        self._weights = weights
        self._threshold = threshold
        self._parent = np.arange(len(weights))
        self._found = np.zeros(len(weights), np.int64)

    def run(
        self, axes: np.ndarray, leaf_rows: int, block_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's weighted match count in the other block, and the smallest row index in its component.

        A single block is joined with itself. ``block_rows`` must be ``leaf_rows`` times a power of two.
        """
        unit_vectors = self._directions.units()
        n_rows = len(self._weights)
        levels = [
            Hulls.of_points(unit_vectors, self._weights, axes).merged(
                np.arange(0, n_rows, leaf_rows)
            )
        ]
        while leaf_rows << len(levels) <= block_rows:
            levels.append(levels[-1].merged(np.arange(0, len(levels[-1]), 2)))

        left = np.array([0])
        right = np.array([len(levels[-1]) - 1])
        for height, hulls in reversed(list(enumerate(levels))):
            all_link, is_undecided = hulls[left].compare(hulls[right], self._threshold)
            self._link_all(
                left[all_link], right[all_link], hulls.weight, leaf_rows << height
            )
            left = left[is_undecided]
            right = right[is_undecided]
            if height:
                left, right = _split_interval_pairs(
                    left, right, len(levels[height - 1])
                )

        vectors_f32 = unit_vectors.astype(np.float32)
        for i, j in zip(
            (left * leaf_rows).tolist(), (right * leaf_rows).tolist(), strict=True
        ):
            self._link_leaves(
                i, j, vectors_f32[i : i + leaf_rows] @ vectors_f32[j : j + leaf_rows].T
            )
        return self._found, self._roots(np.arange(n_rows))

    def _link_all(
        self, left: np.ndarray, right: np.ndarray, weights: np.ndarray, span: int
    ) -> None:
        interval_counts = np.zeros_like(weights)
        np.add.at(interval_counts, left, weights[right])
        np.add.at(interval_counts, right, weights[left] * (left != right))
        match_counts = np.repeat(interval_counts, span)[: len(self._found)]
        self._found += match_counts
        members = np.flatnonzero(match_counts)
        self._unite(
            np.append(members, left * span),
            np.append(members - members % span, right * span),
        )

    def _link_leaves(
        self, left_start: int, right_start: int, approx_cosines: np.ndarray
    ) -> None:
        """Prefilter pairs in single precision, allowing for rounding error, then verify them in double precision."""
        cutoff = self._threshold - (self._directions.scaled.shape[1] + 4) * float(
            np.finfo(np.float32).eps
        )
        if approx_cosines.max() < cutoff:
            return
        left = left_start + np.flatnonzero(approx_cosines.max(axis=1) >= cutoff)
        right = (
            left
            if left_start == right_start
            else right_start + np.flatnonzero(approx_cosines.max(axis=0) >= cutoff)
        )
        linked = self._directions.cosines(left, right) >= self._threshold
        if left_start == right_start:
            linked |= linked.T | np.eye(len(left), dtype=bool)
        else:
            self._found[right] += self._weights[left] @ linked
        self._found[left] += linked @ self._weights[right]
        rows, columns = np.nonzero(
            linked & (self._roots(left)[:, None] != self._roots(right))
        )
        self._unite(left[rows], right[columns])

    def _unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self._parent, left, right)

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while ((parents := self._parent[roots]) != roots).any():
            self._parent[nodes] = roots = parents
        return roots


def _split_interval_pairs(
    left: np.ndarray, right: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    left = (2 * left[:, None] + [0, 0, 1, 1]).ravel()
    right = (2 * right[:, None] + [0, 1, 0, 1]).ravel()
    is_valid = (left <= right) & (right < n_children)
    return left[is_valid], right[is_valid]
