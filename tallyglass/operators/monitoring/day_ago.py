"""Day-ago detector: compares each bucket with the same bucket 24 hours earlier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numeric import ZERO_TOLERANCE, deviation
from tallyglass.operators.metrics.catalog import MESSENGER_METRICS
from tallyglass.operators.metrics.rollup import ROLLUP_METRICS, to_series
from tallyglass.periods import DAY, seconds

DAY_AGO_THRESHOLD = 0.1


def with_day_ago_value(
    rollup: DataFrame, metrics: Sequence[str] = ROLLUP_METRICS, keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a rollup and add the ``day_ago_value`` for each ``value``.

    It is null if the metric's log had no events in the earlier bucket, since an outage is not a valid baseline.
    """
    flagged = rollup.withColumns(
        {"has_feed": F.col("users_feed") > 0, "has_messages": F.col("messages") > 0}
    )
    series = to_series(flagged, metrics, [*keys, "has_feed", "has_messages"])
    is_messenger_metric = F.col("metric").isin(*MESSENGER_METRICS)
    has_events = F.when(is_messenger_metric, F.col("has_messages")).otherwise(
        F.col("has_feed")
    )
    day_ago_window = (
        Window.partitionBy(*keys, "metric")
        .orderBy(F.unix_seconds("bucket_time"))
        .rangeBetween(-seconds(DAY), -seconds(DAY))
    )
    day_ago_value = F.first(F.when(has_events, F.col("value"))).over(day_ago_window)
    return series.select(
        *keys, "bucket_time", "metric", "value", day_ago_value.alias("day_ago_value")
    )


def detect_day_ago_anomalies(
    series: DataFrame, threshold: float = DAY_AGO_THRESHOLD
) -> DataFrame:
    """Add the ``deviation`` of ``value`` from ``day_ago_value``, and set ``is_alert`` if it exceeds ``threshold``."""
    day_ago_deviation = deviation(F.col("value"), F.col("day_ago_value"))
    return series.withColumns(
        {
            "deviation": day_ago_deviation,
            "is_alert": F.when(
                day_ago_deviation - threshold > ZERO_TOLERANCE, 1
            ).otherwise(0),
        }
    )
