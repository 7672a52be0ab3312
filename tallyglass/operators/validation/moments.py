"""Sufficient statistics for linear regression, based on the centred Gram matrix of the features and label."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations_with_replacement, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.validation.features import SparseEntries, feature_parts
from tallyglass.session import create_local_df
from tallyglass.tasks import Columns, map_partitions, iter_key_runs

_STRATUM_SCHEMA = "fold int, masked boolean, size bigint, means array<double>"
_PART_KEYS = ("stratum", "part")
_PART_SCHEMA = (
    "stratum long, part long, n long, means array<double>, triangle array<double>"
)

# The number of values a task densifies at a time, and the number it processes per output matrix.
_DENSE_VALUES, _VALUES_PER_PART = 1 << 21, 1 << 28
_FAN_IN = 16


class Stratum(NamedTuple):
    """Statistics of a fold's masked or unmasked rows. ``means`` covers any narrow features, then the label."""

    fold: int
    masked: bool
    size: int
    means: list[float]


@dataclass(frozen=True)
class Moments:
    """Count, means and centred cross products of the features and label. The label comes last."""

    n: int
    means: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> Moments:
        centred = matrix - (means := matrix.mean(axis=0))
        return cls(len(matrix), means, centred.T @ centred)

    @classmethod
    def from_triangle(
        cls, n: int, means: Sequence[float], triangle: Sequence[float]
    ) -> Moments:
        upper = np.zeros((len(means), len(means)))
        upper[np.triu_indices(len(means))] = triangle
        return cls(n, np.array(means), upper + np.triu(upper, 1).T)

    def merge(self, other: Moments) -> Moments:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.means - self.means
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n)
        )
        return Moments(n, self.means + delta * (other.n / n), scatter)

    def with_intercept(self, weights: np.ndarray) -> np.ndarray:
        return np.append(weights, self.means[-1] - weights @ self.means[:-1])


_MomentsExtractor = Callable[[pa.RecordBatch], Iterator[Moments]]


def compute_narrow_moments(
    rows: DataFrame, n_features: int, strata: Sequence[Stratum]
) -> list[Moments]:
    """Compute moments with one SQL sum per variable pair, centred per stratum to avoid catastrophic cancellation."""
    variables = [*(f"features[{i}]" for i in range(n_features)), "label"]
    stratum_means = create_local_df(rows.sparkSession, strata, _STRATUM_SCHEMA)
    centred = [f"({variable} - means[{i}])" for i, variable in enumerate(variables)]
    sums = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(centred, 2)
    )
    products = (
        rows.join(broadcast_if_small(stratum_means, len(strata)), ["fold", "masked"])
        .groupBy("fold", "masked")
        .agg(F.expr(f"array({sums}) AS triangle"))
    )
    stratum_products = zip(strata, sorted(products.collect()), strict=True)
    return [
        Moments.from_triangle(stratum.size, stratum.means, row.triangle)
        for stratum, row in stratum_products
    ]


def compute_wide_moments(
    rows: DataFrame, identifier: str, n_features: int, strata: Sequence[Stratum]
) -> list[Moments]:
    """Compute matrix products in tasks and tree-aggregate them, so only one matrix per stratum is collected.

    Rows are first hash-partitioned into large parts, each within a single stratum. Otherwise every task would
    emit a matrix for every stratum, however few rows it had.
    """
    n_parts = [
        math.ceil(stratum.size * n_features / _VALUES_PER_PART) for stratum in strata
    ]
    lookup_rows = [
        (stratum.fold, stratum.masked, i, n_parts[i])
        for i, stratum in enumerate(strata)
    ]
    stratum_lookup = create_local_df(
        rows.sparkSession,
        lookup_rows,
        "fold int, masked boolean, stratum long, n_parts long",
    )
    keyed_examples = (
        rows.select(
            "fold",
            "masked",
            "label",
            F.xxhash64(identifier).alias("part"),
            *feature_parts(rows),
        )
        .join(broadcast_if_small(stratum_lookup, len(strata)), ["fold", "masked"])
        .select(
            "stratum",
            F.pmod("part", "n_parts").alias("part"),
            "indices",
            "values",
            "label",
        )
    )

    def aggregate_parts(parts: DataFrame, measure: _MomentsExtractor) -> DataFrame:
        partitioned = parts.repartition(
            2 * sum(n_parts) + 1, *_PART_KEYS
        ).sortWithinPartitions(*_PART_KEYS)
        return map_partitions(partitioned, partial(_merge_parts, measure), _PART_SCHEMA)

    parts = aggregate_parts(keyed_examples, partial(_moments_from_examples, n_features))
    while max(n_parts, default=1) > 1:
        n_parts = [math.ceil(count / _FAN_IN) for count in n_parts]
        parts = aggregate_parts(
            parts.withColumn("part", F.expr(f"part DIV {_FAN_IN}")), _moments_from_parts
        )
    return list(_moments_from_parts(parts.toArrow().sort_by("stratum")))


def _merge_parts(
    measure: _MomentsExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for (stratum, part), runs in groupby(
        iter_key_runs(batches, _PART_KEYS), itemgetter(0)
    ):
        merged = reduce(
            Moments.merge, (moments for _, run in runs for moments in measure(run))
        )
        yield [stratum], [part], [merged.n], [merged.means], [
            merged.scatter[np.triu_indices(len(merged.means))]
        ]


def _moments_from_examples(
    n_features: int, examples: pa.RecordBatch
) -> Iterator[Moments]:
    chunk_size = _DENSE_VALUES // n_features
    for start in range(0, len(examples), chunk_size):
        chunk = examples.slice(start, chunk_size)
        matrix = SparseEntries.of(chunk["indices"], chunk["values"]).dense(
            n_features + 1
        )
        matrix[:, -1] = chunk["label"]
        yield Moments.of(matrix)


def _moments_from_parts(parts: pa.RecordBatch | pa.Table) -> Iterator[Moments]:
    for n, means, triangle in zip(
        parts["n"], parts["means"], parts["triangle"], strict=True
    ):
        yield Moments.from_triangle(
            n.as_py(), means.values.to_numpy(), triangle.values.to_numpy()
        )
