"""Interquartile range (IQR) anomaly detection, using Tukey fences computed from the preceding buckets.

Window functions here run over one row per series and bucket, so partition size depends on the
time range (96 rows per day) and not on event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyglass.functions.numeric import ZERO_TOLERANCE, array_quantile
from tallyglass.operators.metrics.rollup import (
    aggregate_bucket_measures,
    dates_of,
    fill_neighbouring_buckets,
    filter_by_dates,
    to_series,
)
from tallyglass.periods import BUCKET, seconds
from tallyglass.session import materialize

FENCE_DISTANCE = 3.5


@dataclass(frozen=True)
class IqrDetector:
    """Outlier detector with fences ``distance`` IQRs beyond the quartiles of the ``window`` preceding buckets.

    Fences are defined only if all those buckets have values. Bounds are moving averages of the fences.
    A series has one ``value`` per ``bucket_time`` and is keyed by ``metric`` and any additional keys.
    """

    distance: float = FENCE_DISTANCE
    window: int = 4

    @property
    def memory(self) -> timedelta:
        """The lookback needed to evaluate a bucket."""
        return (self.window + self.window // 2) * BUCKET

    def bands(self, series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Add quartiles and centered moving-average bounds. These look ahead, so they are meant for charts."""
        return self._with_bounds(
            series, _time_ordered_window(keys), ahead=(self.window - 1) // 2
        )

    def judge(self, series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Evaluate each bucket as of its close, without using any later value."""
        window_spec = _time_ordered_window(keys)
        value = F.col("value")
        excess = F.greatest(value - F.col("upper_bound"), F.col("lower_bound") - value)
        previous = F.first(value).over(_bucket_range_frame(window_spec, -1, -1))
        bounds_df = self._with_bounds(series, window_spec, ahead=0).drop("q25", "q75")
        return bounds_df.withColumns(
            {
                "is_alert": F.when(excess > ZERO_TOLERANCE, 1).otherwise(0),
                "drop_vs_previous": 1 - F.try_divide(value, previous),
            }
        )

    def alerts_by(
        self, activity: DataFrame, key: str, metrics: Sequence[str]
    ) -> DataFrame:
        """Return alerts for each metric and non-null ``key`` value, on every date that has events.

        A bucket further than the detector's lookback from any event has a value and bounds of 0, so
        only non-empty buckets and their neighbours are evaluated.
        """
        measures = materialize(aggregate_bucket_measures(activity, key))
        padded_df = fill_neighbouring_buckets(
            measures.filter(F.col(key).isNotNull()), [key], self.memory
        )
        series = to_series(
            filter_by_dates(padded_df, dates_of(measures)), metrics, [key]
        )
        direction = F.when(F.col("value") > F.col("upper_bound"), "high").otherwise(
            "low"
        )
        alerts = (
            self.judge(series, [key])
            .filter("is_alert = 1")
            .withColumn("direction", direction)
        )
        return alerts.select(
            key,
            "metric",
            "bucket_time",
            "value",
            "lower_bound",
            "upper_bound",
            "direction",
        )

    def _with_bounds(
        self, series: DataFrame, window_spec: WindowSpec, ahead: int
    ) -> DataFrame:
        preceding_values = F.collect_list("value").over(
            _bucket_range_frame(window_spec, -self.window, -1)
        )
        sorted_values = F.when(
            F.size("preceding") == self.window, F.sort_array("preceding")
        )
        quartiles = series.withColumn("preceding", preceding_values).select(
            *series.columns,
            array_quantile(sorted_values, self.window, 0.25).alias("q25"),
            array_quantile(sorted_values, self.window, 0.75).alias("q75"),
        )
        margin = self.distance * (F.col("q75") - F.col("q25"))

        def moving_average(fence: Column) -> Column:
            return F.avg(fence).over(
                _bucket_range_frame(window_spec, -(self.window // 2), ahead)
            )

        return quartiles.withColumns(
            {
                "lower_bound": moving_average(F.col("q25") - margin),
                "upper_bound": moving_average(F.col("q75") + margin),
            }
        )


def _time_ordered_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "metric").orderBy(F.unix_seconds("bucket_time"))


def _bucket_range_frame(
    window_spec: WindowSpec, start_offset: int, end_offset: int
) -> WindowSpec:
    """Apply a range frame measured in buckets. Unlike a row frame, it never extends to make up for a gap."""
    return window_spec.rangeBetween(
        start_offset * seconds(BUCKET), end_offset * seconds(BUCKET)
    )
