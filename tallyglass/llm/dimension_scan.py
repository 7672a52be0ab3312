"""Incremental distance comparison between query and candidate vectors (ADSampling; Gao and Long, 2023).

After a random rotation, the first ``d`` of ``D`` dimensions account for about ``d / D`` of any squared distance,
with known variance. After each block of dimensions, a hypothesis test checks whether a candidate could be
within the query's radius, and prunes it if its partial distance is too large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from tallyglass.arrays import group_by, concat_ranges

# Allowed floating-point error in a squared distance, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12
_VALUES_PER_BATCH = 1 << 20


def filter_candidate_pairs(
    queries: Sequence[np.ndarray],
    candidates: Sequence[np.ndarray],
    radii: np.ndarray,
    margin: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate row indices of the pairs that pass every test.

    Both ``queries`` and ``candidates`` are given as column blocks.
    """
    n_dimensions = sum(block.shape[1] for block in queries)
    query_sq_norms, candidate_sq_norms = (
        _squared_norms(blocks[0]) for blocks in (queries, candidates)
    )
    squared_radii = radii**2 + _ROUNDING_TOLERANCE * (
        radii**2 + sum(map(_squared_norms, queries))
    )

    def compute_thresholds(n_scanned: int) -> np.ndarray:
        fraction = n_scanned / n_dimensions
        return (
            squared_radii
            * fraction
            * (1 + margin * math.sqrt((1 - fraction) / n_scanned)) ** 2
        )

    n_scanned = queries[0].shape[1]
    first_block_dists = (
        query_sq_norms[:, None] + candidate_sq_norms - 2 * queries[0] @ candidates[0].T
    )
    query_idx, candidate_idx = np.nonzero(
        first_block_dists <= compute_thresholds(n_scanned)[:, None]
    )
    partial_dists = first_block_dists[query_idx, candidate_idx]
    for query_block, candidate_block in zip(queries[1:], candidates[1:], strict=True):
        n_scanned += query_block.shape[1]
        partial_dists += squared_distances(
            query_block, candidate_block, query_idx, candidate_idx
        )
        passed = np.flatnonzero(
            partial_dists <= compute_thresholds(n_scanned)[query_idx]
        )
        query_idx = query_idx[passed]
        candidate_idx = candidate_idx[passed]
        partial_dists = partial_dists[passed]
    return query_idx, candidate_idx


def squared_distances(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    distances = np.empty(len(left_rows))
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    for start in range(0, len(distances), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = _squared_norms(
            left[left_rows[batch]] - right[right_rows[batch]]
        )
    return distances


def nearest_pairs(
    query_idx: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest pairs for each query, breaking ties by smaller id."""
    order = np.lexsort((ids, distances, query_idx))
    _, _, bounds = group_by(query_idx[order])
    return order[concat_ranges(bounds[:-1], np.diff(bounds).clip(max=k))]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
