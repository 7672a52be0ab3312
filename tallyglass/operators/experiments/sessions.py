"""Sessionization: split each unit's events wherever inactivity exceeds the session gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket
from tallyglass.operators.experiments.units import UNIT, Experiments

SESSION_GAP = timedelta(minutes=30)

_COUNTS = ("feed_rows", "likes", "views")
_MICROS_PER_MINUTE = 60_000_000


def aggregate_unit_sessions(
    experiments: Experiments, activity: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each unit's number of ``sessions``, total session ``minutes`` and feed event counts.

    A session lasts from its first event to its last. Events in the same ``gap``-wide time bucket always share a
    session, so each bucket is pre-aggregated to its first and last timestamp before sorting. This limits skew:
    even a shared account has at most one row per bucket to sort.
    """
    event_micros = F.unix_micros("event_time")
    count_aggs = [F.sum(name).alias(name) for name in _COUNTS]
    buckets = (
        experiments.enrol(activity)
        .groupBy(*UNIT, event_bucket(gap))
        .agg(
            F.min(event_micros).alias("first"),
            F.max(event_micros).alias("last"),
            *count_aggs,
        )
        .withColumn(
            "last_before",
            F.lag("last").over(Window.partitionBy(*UNIT).orderBy("first")),
        )
    )
    is_same_session = F.coalesce(
        F.col("first") - F.col("last_before") <= gap // timedelta.resolution,
        F.lit(False),
    )
    duration_micros = F.col("last") - F.when(
        is_same_session, F.col("last_before")
    ).otherwise(F.col("first"))
    minutes = (F.sum(duration_micros) / _MICROS_PER_MINUTE).alias("minutes")
    return buckets.groupBy(*UNIT).agg(
        F.count_if(~is_same_session).alias("sessions"), minutes, *count_aggs
    )
