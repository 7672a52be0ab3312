"""Rounding, deviation and number formatting. Division by zero and null operands return null."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point noise.
ZERO_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is finite, propagating nulls. NaN sorts above infinity, so one comparison rejects both."""
    return F.abs(value) < math.inf


def round_hundredths(value: Column) -> Column:
    """Round to two decimals using half-to-even on the scaled double, and normalize negative zero.

    This matches NumPy and pandas. Spark's two rounding functions differ from it at 0.125 and 1.015.
    """
    return F.rint(value * 100) / 100 + 0.0


def rounded_ratio(numerator: str, denominator: str) -> Column:
    return round_hundredths(F.try_divide(numerator, denominator))


def rounded_percent(numerator: str, denominator: str) -> Column:
    return round_hundredths(F.try_divide(F.col(numerator) * 100, denominator))


def deviation(left: Column, right: Column) -> Column:
    """Return the relative deviation ``1 - min/max``, so halving and doubling both give 0.5."""
    both_non_null = left.isNotNull() & right.isNotNull()
    return F.when(
        both_non_null, 1 - F.try_divide(F.least(left, right), F.greatest(left, right))
    )


def snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def array_quantile(sorted_values: Column, size: int, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array of ``size`` numbers."""
    rank = quantile * (size - 1)
    lower = sorted_values[math.floor(rank)]
    upper = sorted_values[math.ceil(rank)]
    return lower + (upper - lower) * (rank % 1)


def format_decimal(value: Column) -> Column:
    """Format with one decimal place, or two if needed, without scientific notation: ``20.0``, ``-3.14``."""
    return F.regexp_replace(value.cast("decimal(38,2)").cast("string"), "0$", "")


def percent_text(value: Column) -> Column:
    return F.concat(format_decimal(value), F.lit("%"))
