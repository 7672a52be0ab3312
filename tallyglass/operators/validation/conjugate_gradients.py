"""Ridge regression for feature sets whose Gram matrix is too large to hold in memory.

The normal equations are solved by preconditioned conjugate gradients (Hestenes and Stiefel, 1952), which need
only matrix-vector products with the feature matrix. Each pass over the examples runs one iteration for all
folds, and the data sent to and collected from tasks is the size of their weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa

from tallyglass.operators.validation.features import SparseEntries, feature_parts
from tallyglass.operators.validation.folds import Folds, Subset
from tallyglass.tasks import sum_arrays

_RELATIVE_RESIDUAL = 1e-10


def fit_ridge_cg(folds: Folds, fit_on: Subset, penalty: float) -> np.ndarray:
    """Return one row per held-out fold: the weights followed by the intercept, or NaN if no model can be fitted."""
    examples = folds.rows.filter(fit_on.condition()).select(
        "fold", "label", *feature_parts(folds.rows)
    )
    shape = (folds.n_folds, folds.n_features + 1)
    penalties = np.append(np.full(folds.n_features, penalty), 0)

    def sum_term(term: Callable) -> np.ndarray:
        return sum_arrays(
            examples, "values", partial(_sum_per_fold, term, shape), shape
        )

    residual = sum_term(_label_term)
    diagonal = sum_term(_diagonal_term) + penalties
    solution = np.zeros(shape)
    direction = _safe_divide(residual, diagonal)
    norm_sq = _dot(residual, direction)
    threshold = norm_sq * _RELATIVE_RESIDUAL**2
    while (unconverged := norm_sq > threshold).any():
        matvec = sum_term(partial(_prediction_term, direction)) + penalties * direction
        step = unconverged * _safe_divide(norm_sq, _dot(direction, matvec))
        solution = solution + step * direction
        residual = residual - step * matvec
        norm_sq, prev_norm_sq = (
            _dot(residual, _safe_divide(residual, diagonal)),
            norm_sq,
        )
        direction = (
            _safe_divide(residual, diagonal)
            + _safe_divide(norm_sq, prev_norm_sq) * direction
        )
    is_fitted = (diagonal[:, -1:] > 0) & np.isfinite(diagonal + norm_sq).all(
        axis=1, keepdims=True
    )
    return np.where(is_fitted, solution, np.nan)


def _sum_per_fold(
    term: Callable, shape: tuple[int, int], examples: pa.RecordBatch
) -> np.ndarray:
    """Compute ``[X, 1].T @ v`` over each fold's training rows, where ``term`` returns ``X`` and ``v``."""
    features = SparseEntries.of(examples["indices"], examples["values"])
    sums = np.zeros(shape)
    for fold in range(len(sums)):
        entries, row_weights = term(features, examples["label"].to_numpy(), fold)
        row_weights = np.where(examples["fold"].to_numpy() == fold, 0, row_weights)
        sums[fold] = np.append(
            entries.transposed_times(row_weights, shape[1] - 1), row_weights.sum()
        )
    return sums


def _label_term(
    entries: SparseEntries, labels: np.ndarray, fold: int
) -> tuple[SparseEntries, np.ndarray]:
    return entries, labels


def _diagonal_term(
    entries: SparseEntries, labels: np.ndarray, fold: int
) -> tuple[SparseEntries, np.ndarray]:
    return replace(entries, values=entries.values**2), np.ones(len(labels))


def _prediction_term(
    models: np.ndarray, entries: SparseEntries, labels: np.ndarray, fold: int
) -> tuple[SparseEntries, np.ndarray]:
    return entries, entries.times(models[fold]) + models[fold, -1]


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
