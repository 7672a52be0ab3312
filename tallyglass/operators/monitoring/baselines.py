"""Seasonal baselines: each metric's value in a bucket alongside its values one day and one week earlier.

A baseline covers 45 minutes, so counts are divided by three to match a 15-minute bucket. Users are
deduplicated over all 45 minutes, so long sessions put their baseline below the typical bucket.
An empty bucket has counts of 0, but an empty baseline is null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import second_of_day
from tallyglass.operators.metrics.catalog import CATALOG, Metric
from tallyglass.operators.metrics.rollup import date_buckets, filter_by_dates
from tallyglass.operators.metrics.slices import LEVEL, Slice, with_listed_levels
from tallyglass.operators.monitoring.windows import (
    BASELINE_DAYS,
    DAYS_AGO,
    WINDOW_BUCKETS,
    dates_with_events,
    window_has_events,
    compute_window_measures,
)
from tallyglass.periods import ALL_TIME, HOUR, Period, merge_periods, seconds
from tallyglass.session import materialize
from tallyglass.zones import UTC_ZONE, Zone

VALUE_COLUMNS = tuple(f"day_{days}_value" for days in DAYS_AGO)

# Traffic is too low for anomaly detection between midnight and this time of day.
QUIET_PERIOD = HOUR


def is_monitored(time: Column | str = "bucket_time") -> Column:
    return second_of_day(time) >= seconds(QUIET_PERIOD)


def monitored_periods(
    dates: Iterable[date], zone: Zone = UTC_ZONE, bounds: Period = ALL_TIME
) -> list[Period]:
    """Return the period after the quiet hour of each local date, clipped to ``bounds``."""
    return merge_periods(
        zone.period(day, day, since=QUIET_PERIOD).overlap(bounds) for day in dates
    )


def monitored_buckets(windows: DataFrame) -> DataFrame:
    """Return every bucket after the quiet hour for each date with events."""
    return date_buckets(dates_with_events(windows)).filter(is_monitored())


def unpivot_window_measures(windows: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """Unpivot window measures into one row per catalogue metric, with its current value and both baselines."""
    metric_structs = [
        f"struct('{name}' AS metric, {', '.join(_value_sql(CATALOG[name], days) for days in DAYS_AGO)})"
        for name in metrics
    ]
    return windows.selectExpr(
        "bucket_time", *LEVEL, f"inline(array({', '.join(metric_structs)}))"
    )


def compute_listed_level_values(
    windows: DataFrame,
    buckets: DataFrame,
    slices: Sequence[Slice],
    metrics: Iterable[str],
) -> DataFrame:
    """Compute values for every given bucket and listed level, including those without events."""
    dense_windows = with_listed_levels(buckets, slices).join(
        windows, ["bucket_time", *LEVEL], "left"
    )
    return unpivot_window_measures(dense_windows, metrics)


def compute_historical_values(
    activity: DataFrame, slices: Sequence[Slice], metrics: Iterable[str]
) -> DataFrame:
    """Compute values for every listed level and monitored bucket on each date with events."""
    windows = materialize(compute_window_measures(activity, slices))
    return compute_listed_level_values(
        windows, monitored_buckets(windows), slices, metrics
    )


def compute_sparse_level_values(
    activity: DataFrame, slices: Sequence[Slice], metrics: Iterable[str]
) -> DataFrame:
    """Compute values for the monitored buckets in which a level has both baselines.

    Only those buckets can trigger alerts, so high-cardinality slices don't need a dense grid.
    """
    windows = materialize(compute_window_measures(activity, slices))
    eligible_windows = windows.filter(is_monitored() & F.col("group_level").isNotNull())
    for days in BASELINE_DAYS:
        eligible_windows = eligible_windows.filter(window_has_events(days))
    return unpivot_window_measures(
        filter_by_dates(eligible_windows, dates_with_events(windows)), metrics
    )


def _value_sql(metric: Metric, days_ago: int) -> str:
    prefix = f"day_{days_ago}_"
    value = metric.value_sql(prefix)
    if not metric.is_ratio and days_ago == 0:
        value = f"coalesce({value}, 0)"
    elif not metric.is_ratio:
        value = f"if({metric.has_events_sql(prefix)}, {value} / {WINDOW_BUCKETS}, null)"
    return f"{value} AS {prefix}value"
