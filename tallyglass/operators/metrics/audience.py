"""Feed and messenger active users: exact counts, and estimates from mergeable HyperLogLog sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import bucket_start, event_bucket, event_date
from tallyglass.operators.metrics.measures import measure, aggregate_per_user
from tallyglass.operators.metrics.slices import (
    LEVEL,
    Slice,
    explode_slices,
    stack_levels,
)
from tallyglass.periods import DAY, HOUR
from tallyglass.sources.schemas import FEED, MESSAGES

GRAINS = {"hour": HOUR, "day": DAY}

# A sketch of 2^bits registers has a standard error of about 1.04 / sqrt(2^bits).
_DASHBOARD_SKETCH_BITS = 13
_STORED_SKETCH_BITS = 16


def compute_audience_split(activity: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Count feed-only users, messenger-only users and users of both, per date and slice level."""
    users_both = F.col("users_both")
    return measure(explode_slices(activity, slices), event_date(), *LEVEL).select(
        "event_date",
        *LEVEL,
        (F.col("users_feed") - users_both).alias("feed_only"),
        (F.col("users_msg") - users_both).alias("msg_only"),
        users_both.alias("dau_both"),
    )


def compute_rolling_audience(activity: DataFrame, window_days: int = 7) -> DataFrame:
    """Count exact distinct users over the rolling window ending on each date that has events.

    Each active date is forward-filled until the user's next one, or until it leaves the window. A user then
    has at most one row per window, so windows are counted without shuffling a copy of the row for each.
    """
    user_window = Window.partitionBy("user_id").orderBy("active_date")

    def last_active_date(counter: str) -> Column:
        return F.max(F.when(F.col(counter) > 0, F.col("active_date"))).over(user_window)

    def in_window(date_col: str) -> Column:
        return F.datediff("event_date", date_col) < window_days

    spans = aggregate_per_user(activity, event_date().alias("active_date")).select(
        "active_date",
        last_active_date("feed_rows").alias("last_feed"),
        last_active_date("messages").alias("last_message"),
        F.least(
            F.date_add("active_date", window_days - 1),
            F.date_sub(F.lead("active_date").over(user_window), 1),
        ).alias("until"),
    )
    return (
        spans.withColumn("event_date", _explode_date_range("active_date", "until"))
        .groupBy("event_date")
        .agg(
            F.count_if(in_window("last_feed")).alias("wau_feed"),
            F.count_if(in_window("last_message")).alias("wau_msg"),
            F.count_if(in_window("last_feed") & in_window("last_message")).alias(
                "wau_both"
            ),
            F.count("*").alias("wau_any"),
            F.max("active_date").alias("newest"),
        )
        .filter(F.col("newest") == F.col("event_date"))
        .drop("newest")
    )


def estimate_active_users(
    activity: DataFrame,
    slices: Sequence[Slice],
    grains: Mapping[str, timedelta] = GRAINS,
) -> DataFrame:
    """Count events and estimate distinct users per grain, period and slice level.

    Every grain must be a multiple of the finest one. Sketches are built once at the finest grain and
    rolled up by union, so user IDs are never shuffled.
    """
    base_sketches = activity.groupBy(
        event_bucket(min(grains.values())), *[s.level() for s in slices]
    ).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg("user_id", _DASHBOARD_SKETCH_BITS).alias("sketch"),
    )
    level_sketches = stack_levels(
        base_sketches, ["bucket_time", "n_events", "sketch"], [s.name for s in slices]
    )
    period_starts = [
        bucket_start("bucket_time", width).alias(grain)
        for grain, width in grains.items()
    ]
    return (
        level_sketches.unpivot(
            [*LEVEL, "n_events", "sketch"], period_starts, "grain", "period_start"
        )
        .groupBy("grain", "period_start", *LEVEL)
        .agg(
            F.sum("n_events").alias("n_events"),
            _estimate_union_size(F.col("sketch")).alias("users"),
        )
    )


def build_daily_sketches(activity: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of users per log and date, each at most 64 KiB."""
    sketch = F.hll_sketch_agg("user_id", _STORED_SKETCH_BITS)
    return activity.groupBy("log_name", event_date()).agg(sketch.alias("sketch"))


def estimate_rolling_audience(
    sketches: DataFrame, windows: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate rolling active users for each window length in days, using only ``build_daily_sketches`` output."""

    def sketch_for_log(log_name: str) -> Column:
        return F.when(F.col("log_name") == log_name, F.col("sketch"))

    last_window_end = F.date_add("sketch_date", F.col("window_days") - 1)
    estimates = (
        sketches.withColumnRenamed("event_date", "sketch_date")
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn("event_date", _explode_date_range("sketch_date", last_window_end))
        .groupBy("event_date", "window_days")
        .agg(
            _estimate_union_size(sketch_for_log(FEED)).alias("users_feed"),
            _estimate_union_size(sketch_for_log(MESSAGES)).alias("users_msg"),
            _estimate_union_size(F.col("sketch")).alias("users_any"),
            F.max("sketch_date").alias("newest"),
        )
        .filter(F.col("newest") == F.col("event_date"))
        .drop("newest")
    )
    overlap = F.col("users_feed") + F.col("users_msg") - F.col("users_any")
    clamped_overlap = F.greatest(F.lit(0), F.least(overlap, "users_feed", "users_msg"))
    return estimates.withColumn("users_both", clamped_overlap)


def _explode_date_range(first_date: Column | str, last_date: Column | str) -> Column:
    return F.explode(F.sequence(first_date, last_date))


def _estimate_union_size(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
