"""Fifteen-minute time series. Empty buckets are zero-filled so that missing traffic can trigger an alert."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket, event_date, hour_minute, midnight
from tallyglass.functions.numeric import rounded_percent
from tallyglass.operators.metrics.measures import MEASURES, measure
from tallyglass.periods import BUCKET, DAY, Period, seconds, to_epoch
from tallyglass.zones import UTC_ZONE, Zone

ROLLUP_COUNTS = ("users_feed", "likes", "views", "users_msg", "messages")
ROLLUP_METRICS = (*ROLLUP_COUNTS, "ctr_pct")


def aggregate_bucket_measures(activity: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the measures for every non-empty bucket."""
    return measure(activity, *keys, event_bucket())


def collect_event_dates(activity: DataFrame, zone: Zone = UTC_ZONE) -> list[date]:
    return sorted(activity.agg(F.collect_set(zone.date())).first()[0])


def dates_of(buckets: DataFrame) -> DataFrame:
    return buckets.select(event_date("bucket_time")).distinct()


def filter_by_dates(buckets: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep the rows whose ``bucket_time`` falls on one of the given dates."""
    dated_buckets = buckets.withColumn("event_date", event_date("bucket_time"))
    return dated_buckets.join(dates, "event_date", "left_semi").select(*buckets.columns)


def date_buckets(dates: DataFrame) -> DataFrame:
    """Generate every ``bucket_time`` for each ``event_date``."""
    day_start = F.unix_seconds(midnight("event_date"))
    bucket_starts = dates.select(
        _explode_bucket_starts(day_start, day_start + seconds(DAY - BUCKET), BUCKET)
    )
    return bucket_starts.select(F.timestamp_seconds("mark").alias("bucket_time"))


def period_buckets(spark: SparkSession, period: Period) -> DataFrame:
    """Generate every ``bucket_time`` in a period, which must start on a quarter hour."""
    start = to_epoch(period.start)
    end = to_epoch(period.end)
    bucket_starts = spark.range(
        start, max(start, end), seconds(BUCKET), numPartitions=1
    )
    return bucket_starts.select(F.timestamp_seconds("id").alias("bucket_time"))


def explode_buckets(periods: Sequence[Period]) -> Column:
    """Explode periods into one row per ``bucket_time``. Each must be non-empty and start on a quarter hour."""
    step = seconds(BUCKET)
    sequence_exprs = [
        f"sequence({to_epoch(p.start)}L, {to_epoch(p.end) - 1}L, {step}L)"
        for p in periods
    ]
    bucket_starts = F.flatten(
        F.expr(f"array({', '.join(sequence_exprs)})").cast("array<array<long>>")
    )
    return F.explode(
        F.transform(bucket_starts, lambda start: F.timestamp_seconds(start))
    ).alias("bucket_time")


def count_buckets(periods: Sequence[Period]) -> int:
    return sum((period.end - period.start) // BUCKET for period in periods)


def fill_buckets(measures: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return measures for exactly the given buckets, zero-filling missing values."""
    return buckets.join(measures, "bucket_time", "left").fillna(0)


def fill_dates(measures: DataFrame, width: timedelta = BUCKET) -> DataFrame:
    """Zero-fill the missing buckets of every date that has at least one bucket."""
    time = F.unix_seconds("bucket_time")
    day_start = time - F.pmod(time, seconds(DAY))
    date_window = Window.partitionBy(day_start).orderBy("bucket_time")
    fill_start = F.when(F.lag(time).over(date_window).isNull(), day_start).otherwise(
        time
    )
    next_start = F.coalesce(F.lead(time).over(date_window), day_start + seconds(DAY))
    return _pad_with_zeros(measures, (), fill_start, next_start - seconds(width), width)


def fill_neighbouring_buckets(
    measures: DataFrame, keys: Sequence[str], padding: timedelta
) -> DataFrame:
    """Zero-fill the empty buckets within ``padding`` of a non-empty bucket in the same series.

    This keeps the work for many small series proportional to their events, whereas a dense grid
    would grow with series times buckets.
    """
    time = F.unix_seconds("bucket_time")
    step = seconds(BUCKET)
    padding_seconds = seconds(padding)
    series_window = Window.partitionBy(*keys).orderBy("bucket_time")
    after_previous_padding = F.lag(time).over(series_window) + padding_seconds + step
    fill_start = F.least(
        time, F.greatest(time - padding_seconds, after_previous_padding)
    )
    fill_end = F.least(time + padding_seconds, F.lead(time).over(series_window) - step)
    return _pad_with_zeros(measures, keys, fill_start, fill_end, BUCKET)


def with_ctr_pct(measures: DataFrame) -> DataFrame:
    return measures.withColumn("ctr_pct", rounded_percent("likes", "views"))


def activity_rollup(activity: DataFrame, width: timedelta = BUCKET) -> DataFrame:
    """Compute the six rollup metrics for every bucket of every date with events."""
    rollup = with_ctr_pct(fill_dates(measure(activity, event_bucket(width)), width))
    return rollup.select(
        "bucket_time",
        event_date("bucket_time"),
        hour_minute("bucket_time").alias("hour_min"),
        *ROLLUP_METRICS,
    )


def to_series(
    rollup: DataFrame,
    metrics: Sequence[str] = ROLLUP_METRICS,
    id_columns: Sequence[str] = (),
) -> DataFrame:
    """Unpivot a rollup to the long format that detectors expect: ``bucket_time``, ``metric`` and ``value``."""
    return rollup.unpivot(
        [*id_columns, "bucket_time"], list(metrics), "metric", "value"
    )


def _explode_bucket_starts(first: Column, last: Column, width: timedelta) -> Column:
    return F.explode(F.sequence(first, last, F.lit(seconds(width)))).alias("mark")


def _pad_with_zeros(
    measures: DataFrame,
    keys: Sequence[str],
    first: Column,
    last: Column,
    width: timedelta,
) -> DataFrame:
    """Explode each row into the buckets from ``first`` to ``last`` inclusive, zero-filling the added ones."""
    with_bounds = measures.withColumns({"first": first, "last": last})
    exploded = with_bounds.select(
        "*", _explode_bucket_starts(F.col("first"), F.col("last"), width)
    )
    is_original_bucket = F.col("mark") == F.unix_seconds("bucket_time")
    return exploded.select(
        *keys,
        F.timestamp_seconds("mark").alias("bucket_time"),
        *[
            F.when(is_original_bucket, F.col(name)).otherwise(0).alias(name)
            for name in MEASURES
        ],
    )
