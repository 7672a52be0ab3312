"""PCA whitening of embeddings, based on a covariance matrix computed without rounding error.

Values are quantized to fixed-point integers and centred. Tasks then compute the sum of squares of each dimension
and each pairwise sum of dimensions. By the polarisation identity, ``cov(a, b) = (var(a + b) - var(a) - var(b)) / 2``,
these variances determine all covariances. The subtraction would suffer cancellation in floating point but is
exact in integers, so the fit is bitwise reproducible regardless of partitioning or task retries.

Fitting takes two passes and transforming takes one. Only partial sums are shuffled; their count scales with the dimension.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import to_list_array
from tallyglass.llm.vectors import to_matrix, scatter_with_nulls
from tallyglass.tasks import (
    Columns,
    map_partitions,
    iter_slices,
    sum_arrays,
    with_computed_columns,
)

_DIGIT_BITS = 32
_DEVIATION_DIGITS = 38


@dataclass(frozen=True)
class FixedPoint:
    """Fixed-point quantization grid that maps a value ``c`` to the integer ``floor(scale * c) + zero_point``."""

    scale: float = 1024
    zero_point: int = 0

    def encode(self, values: np.ndarray) -> np.ndarray:
        if np.abs(values).max(initial=0) >= 2.0**61 / self.scale:
            raise ValueError(
                f"an entry is too large for a grid of {self.scale} steps per unit"
            )
        return np.floor(values * self.scale).astype(np.int64) + self.zero_point


@dataclass(frozen=True)
class Whitening:
    """PCA whitening model fitted on ``n`` vectors, whose quantized mean is ``centre + excess / n``.

    ``variances`` holds the covariance eigenvalues in descending order; the columns of ``axes`` are the eigenvectors.

    Only the ``embedding`` column is read. Vectors that are null or contain null or non-finite values are excluded
    from the fit. Short and empty vectors are zero-padded, and rows are not deduplicated.
    """

    grid: FixedPoint
    n: int
    centre: np.ndarray
    excess: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, grid: FixedPoint = FixedPoint()) -> Whitening:
        """Fit the model on all rows. An empty DataFrame has no variance, so it yields no components to project onto."""
        n, *shifted_sums = _exact_sums(df, partial(_count_and_sums, grid)).tolist() or [
            0,
            0,
        ]
        totals = np.array(shifted_sums, object) + n * grid.zero_point
        divisor = max(n, 1)
        centre = (totals // divisor).astype(np.int64)
        excess = totals % divisor

        covariance = np.zeros((len(centre), len(centre)))
        if n:
            covariance = _covariance_from_squares(
                _exact_sums(df, partial(_sums_of_squares, grid, centre)), excess, n
            )
        variances, axes = np.linalg.eigh(covariance)
        # Eigenvector signs are arbitrary. Normalize them so that refits on similar data are comparable.
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
        return cls(
            grid,
            n,
            centre,
            excess.astype(np.int64),
            variances[::-1].clip(0),
            axes[:, ::-1],
        )

    @property
    def rank(self) -> int:
        """Numerical rank: the number of components whose variance exceeds the decomposition's rounding error."""
        return int(
            (
                self.variances
                > self.variances[0] * len(self.variances) * np.finfo(float).eps
            ).sum()
        )

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or zeros if the total variance is zero."""
        return self.variances / (self.variances.sum() or 1)

    def transform(self, df: DataFrame, n_components: int | None = None) -> DataFrame:
        """Add or replace the ``whitened`` and ``deviation`` columns. Both are null for invalid vectors.

        ``whitened`` holds the leading components, at most ``rank`` of them. ``deviation`` is the squared distance
        from the mean times ``n`` squared: an exact integer for ranking outliers, or null if it exceeds 38 digits.
        """
        output_dim = self.rank if n_components is None else min(n_components, self.rank)
        projection = self.axes[:, :output_dim] / np.sqrt(self.variances[:output_dim])
        whiten = partial(
            _whiten, self.grid, self.n, self.centre, self.excess, projection
        )
        schema = f"whitened array<double>, deviation decimal({_DEVIATION_DIGITS}, 0)"
        return with_computed_columns(df, F.col("embedding"), whiten, schema)


def identity_error(df: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity, over all rows."""
    whitened_df = df.select("whitened").dropna()
    if not n_components or not (n := whitened_df.count()):
        return 0.0

    def batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return to_matrix(batch["whitened"], n_components)[0]

    def compute_scatter_matrix(batch: pa.RecordBatch) -> np.ndarray:
        centred = batch_to_matrix(batch) - mean
        return centred.T @ centred

    mean = (
        sum_arrays(
            whitened_df,
            "whitened",
            lambda batch: batch_to_matrix(batch).sum(axis=0),
            [n_components],
        )
        / n
    )
    covariance = (
        sum_arrays(whitened_df, "whitened", compute_scatter_matrix, [n_components] * 2)
        / n
    )
    return float(np.abs(covariance - np.eye(n_components)).max())


def _count_and_sums(grid: FixedPoint, embeddings: pa.Array) -> np.ndarray:
    """Return the vector count and per-dimension sums, relative to the zero point so missing dimensions add nothing."""
    quantized = grid.encode(to_matrix(embeddings)[0]) - grid.zero_point
    return np.append(
        len(quantized),
        _widen_if_needed(quantized, _max_abs(quantized) * len(quantized)).sum(axis=0),
    )


def _sums_of_squares(
    grid: FixedPoint, centre: np.ndarray, embeddings: pa.Array
) -> np.ndarray:
    """Return sums of squares as a row-major upper triangle: single dimensions on the diagonal, pairwise sums above."""
    centred = grid.encode(to_matrix(embeddings, len(centre))[0]) - centre
    dimensions = np.ascontiguousarray(
        _widen_if_needed(centred, (2 * _max_abs(centred)) ** 2 * len(centred)).T
    )
    triangle = []
    for i, dimension in enumerate(dimensions):
        terms = dimensions[i:] + dimension
        terms[0] = dimension
        triangle.append(np.einsum("dr,dr->d", terms, terms))
    return np.concatenate(triangle)


def _covariance_from_squares(
    sums_of_squares: np.ndarray, excess: np.ndarray, n: int
) -> np.ndarray:
    """Compute the covariance from ``_sums_of_squares``, using integer arithmetic until the final division."""
    row_idx, col_idx = np.triu_indices(len(excess))
    is_pair = row_idx != col_idx
    # Variances scaled by n squared. The second term corrects for the offset between the centre and the true mean.
    scaled_variances = (
        n * sums_of_squares - (excess[row_idx] + excess[col_idx] * is_pair) ** 2
    )
    diagonal = scaled_variances[~is_pair]
    scaled_covariances = np.where(
        is_pair,
        scaled_variances - diagonal[row_idx] - diagonal[col_idx],
        2 * scaled_variances,
    )
    covariance = np.zeros((len(excess), len(excess)))
    covariance[row_idx, col_idx] = covariance[col_idx, row_idx] = scaled_covariances / (
        2 * n * n
    )
    return covariance


def _whiten(
    grid: FixedPoint,
    n: int,
    centre: np.ndarray,
    excess: np.ndarray,
    projection: np.ndarray,
    embeddings: pa.Array,
) -> Columns:
    matrix, is_valid = to_matrix(embeddings, len(centre))
    centred = grid.encode(matrix) - centre
    whitened = (centred - excess / max(n, 1)) @ projection

    widened = _widen_if_needed(
        centred, _max_abs(centred) * max(_max_abs(centred), n) * len(centre)
    )
    sq_norms, cross_terms = (
        np.asarray(terms.sum(axis=1), object)
        for terms in (widened * widened, widened * excess)
    )
    deviation = (
        n * n * sq_norms - 2 * n * cross_terms + sum(x**2 for x in excess.tolist())
    )
    deviation_array = pa.array(
        deviation,
        pa.decimal128(_DEVIATION_DIGITS, 0),
        mask=deviation >= 10**_DEVIATION_DIGITS,
    )
    whitened_array = to_list_array(
        whitened.ravel(), np.arange(len(whitened) + 1) * projection.shape[1]
    )
    return scatter_with_nulls(whitened_array, is_valid), scatter_with_nulls(
        deviation_array, is_valid
    )


def _exact_sums(
    df: DataFrame, aggregate_slice: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Sum the integer arrays computed for each slice. Partial sums are shuffled as 32-bit digits to avoid overflow."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(0, object)
        for batch_slice in iter_slices(batches, "embedding"):
            shorter, totals = sorted(
                [totals, aggregate_slice(batch_slice["embedding"]).astype(object)],
                key=len,
            )
            totals[: len(shorter)] += shorter
        for shift in count(0, _DIGIT_BITS):
            carry = (totals + (1 << _DIGIT_BITS - 1)) >> _DIGIT_BITS
            digits = (totals - (carry << _DIGIT_BITS)).astype(np.int64)
            yield np.arange(len(totals)), np.full(len(totals), shift), digits
            if not (totals := carry).any():
                return

    digits_df = map_partitions(
        df.select("embedding"), sum_partition, "cell long, shift long, digit long"
    )
    indices, shifts, sums = (
        column.to_numpy()
        for column in digits_df.groupBy("cell", "shift").sum("digit").toArrow()
    )
    totals = np.zeros(indices.max(initial=-1) + 1, object)
    np.add.at(totals, indices, sums.astype(object) << shifts.astype(object))
    return totals


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _widen_if_needed(values: np.ndarray, max_result: int) -> np.ndarray:
    """Convert to arbitrary-precision Python integers if ``max_result`` would overflow int64."""
    return values if max_result < 2**63 else values.astype(object)
