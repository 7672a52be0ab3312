"""Distribution of a per-unit metric: histograms and quantiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import ZERO_TOLERANCE
from tallyglass.operators.joins import with_group_aggregates

N_BINS = 50
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def histogram(
    samples: DataFrame,
    chart_keys: Sequence[str],
    series_keys: Sequence[str] = (),
    n_bins: int = N_BINS,
    max_charts: int | None = None,
) -> DataFrame:
    """Count ``value`` in equal-width bins from ``lo`` to ``hi``. All series in a chart share the same bins."""
    value = F.col("value")
    bounds = F.min(value).alias("lo"), F.max(value).alias("hi")
    with_bounds = with_group_aggregates(
        samples.filter(value.isNotNull()), chart_keys, *bounds, max_groups=max_charts
    )
    return with_bounds.groupBy(
        *chart_keys, *series_keys, bin_index(value, n_bins).alias("bin")
    ).agg(
        F.count("*").alias("n_units"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
    )


def bin_index(value: Column, n_bins: int = N_BINS) -> Column:
    """Return the value's zero-based index among equal-width bins between the ``lo`` and ``hi`` columns."""
    raw_index = F.floor(
        F.try_divide(n_bins * (value - F.col("lo")), F.col("hi") - F.col("lo"))
        + ZERO_TOLERANCE
    )
    return F.least(F.coalesce(raw_index, F.lit(0)), F.lit(n_bins - 1)).cast("int")


def estimate_percentiles(
    samples: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate the percentiles of ``value`` with a mergeable sketch. Every estimate is an observed value."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        samples.filter(F.col("value").isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), estimates.alias("estimates"))
        .select(
            "*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates"))
        )
        .select(
            *keys,
            F.col("key").alias("pct"),
            "n_values",
            F.col("value").alias("estimate"),
        )
    )
