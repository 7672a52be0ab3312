"""Detect outlier users, such as shared accounts, by applying Tukey's fences until no outliers remain."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.monitoring.iqr import FENCE_DISTANCE
from tallyglass.operators.ranking import value_range, with_position
from tallyglass.session import materialize


def trim_outliers(
    units: DataFrame, column: str, iqr_multiplier: float = FENCE_DISTANCE
) -> DataFrame:
    """Add ``removed_in_round``: the one-based round in which the unit fell outside the fences, or null.

    Each round computes exact quartiles of the remaining units. These always form a contiguous range of the
    sort order, so distinct values are ranked once and each round only needs rank lookups.
    """
    units = materialize(units)
    value, frequency = F.col("value"), F.col("count")
    frequencies = units.groupBy(F.col(column).alias("value")).count().dropna()
    ranked = materialize(
        with_position(frequencies, [], ["value"], value_range(value), frequency)
    )

    def count_units_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, frequency)), F.lit(0))

    fences = []
    remaining = range(ranked.agg(count_units_where(F.lit(True))).first()[0])
    while remaining:
        q25, q75 = ranked.agg(
            _quantile(remaining, 0.25), _quantile(remaining, 0.75)
        ).first()
        low = q25 - iqr_multiplier * (q75 - q25)
        high = q75 + iqr_multiplier * (q75 - q25)
        start, stop = ranked.agg(
            count_units_where(value < low), count_units_where(value <= high)
        ).first()
        inliers = range(max(start, remaining.start), min(stop, remaining.stop))
        if inliers == remaining:
            break
        fences.append([low, high])
        remaining = inliers

    fences_by_round = F.lit(fences).cast("array<array<double>>")
    is_inlier = F.transform(
        fences_by_round, lambda fence: F.col(column).between(fence[0], fence[1])
    )
    removal_round = F.nullif(F.array_position(is_inlier, False), F.lit(0))
    return units.withColumn("removed_in_round", removal_round.cast("int"))


def _quantile(positions: range, probability: float) -> Column:
    """Return an aggregate expression for the interpolated quantile of the units at these sorted positions."""

    def value_at(position: int) -> Column:
        return F.max(F.when(F.col("position") <= position, F.col("value")))

    rank = positions.start + probability * (len(positions) - 1)
    lower = value_at(math.floor(rank))
    upper = value_at(math.ceil(rank))
    return lower + (upper - lower) * (rank % 1)
