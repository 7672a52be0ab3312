"""Embeddings as matrices, within tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyglass.arrays import from_list_array, parent_indices, sums


def to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The sound vectors as rows of doubles, and which of ``embeddings`` those are.

    A vector is sound unless it is null or holds a null or non-finite entry. Short ones are padded with
    zeros, to ``dimension`` or else to the longest.
    """
    values, bounds = from_list_array(embeddings)
    is_sound = embeddings.is_valid().to_numpy(zero_copy_only=False)
    if not (is_finite := np.isfinite(values)).all():
        is_sound = is_sound & (sums(~is_finite, bounds) == 0)
        values = values[is_sound[parent_indices(bounds)]]
    lengths = np.diff(bounds)[is_sound]
    longest = int(lengths.max(initial=1))
    if dimension is not None and longest > dimension:
        raise ValueError(
            f"a vector has {longest} entries, but at most {dimension} are expected"
        )
    matrix = np.zeros((len(lengths), dimension or longest))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix, is_sound


def scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """``values`` in the places that ``is_present`` marks, and nulls in the others."""
    return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))
