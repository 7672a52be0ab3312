"""Queries for metrics by time and slice, and for active user counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyglass.functions.clock import event_bucket, event_date
from tallyglass.jobs import rollups
from tallyglass.operators.metrics import audience
from tallyglass.operators.metrics.catalog import evaluate_catalog
from tallyglass.operators.metrics.formulas import (
    CountMetric,
    Distinct,
    Formula,
    PercentileMetric,
    Total,
    evaluate_formulas,
)
from tallyglass.operators.metrics.measures import aggregate_per_user
from tallyglass.operators.metrics.slices import (
    CITY,
    LEVEL,
    MONITORED_SLICES,
    TOTAL,
    Slice,
    explode_slices,
)
from tallyglass.sources.schemas import MESSAGES
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

_POSTS_VIEWED = Distinct("if(action = 'view', post_id, null)")

LIKERS = CountMetric(
    "likers", Distinct("if(action = 'like', user_id, null)"), label="Users who liked"
)
VIEWS_PER_POST = CountMetric(
    "views_per_post", Total("action = 'view'"), _POSTS_VIEWED, label="Views per post"
)
RECEIVERS = CountMetric(
    "receivers",
    Distinct("receiver_id"),
    log_name=MESSAGES,
    label="Users who got messages",
)
CONTENT_METRICS = (
    CountMetric("posts_viewed", _POSTS_VIEWED),
    VIEWS_PER_POST,
    LIKERS,
    CountMetric("liker_share", LIKERS.numerator, Distinct("user_id")),
)
_LOADING_DELAY = "greatest(0, unix_micros(loaded_at) - unix_micros(event_time)) / 1e6"
LOADING_DELAYS = (
    PercentileMetric("feed_delay_p50", _LOADING_DELAY, 0.5, label="Median feed delay"),
    PercentileMetric(
        "feed_delay_p95", _LOADING_DELAY, 0.95, label="95th percentile of feed delay"
    ),
    PercentileMetric(
        "msg_delay_p50", _LOADING_DELAY, 0.5, MESSAGES, "Median message delay"
    ),
    PercentileMetric(
        "msg_delay_p95",
        _LOADING_DELAY,
        0.95,
        MESSAGES,
        "95th percentile of message delay",
    ),
)
PLATFORM = Slice(
    "platform",
    "CASE WHEN os IN ('iOS', 'Android') THEN 'mobile' WHEN os = 'Web' THEN 'web' END",
    ("mobile", "web"),
)
DAY_PART = Slice(
    "day_part", "if(pmod(unix_seconds(event_time), 86400) < 6 * 3600, 'night', 'day')"
)


def metric_catalog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine catalog metrics per date."""
    return evaluate_catalog(Warehouse(spark, data_dir).activity(), [event_date()])


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine catalog metrics per 15-minute bucket, overall and by monitored operating system."""
    sliced_events = explode_slices(
        Warehouse(spark, data_dir).activity(), MONITORED_SLICES
    )
    return evaluate_catalog(sliced_events, [event_bucket(), *LEVEL])


def custom_metrics_by_slice(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[Formula] = CONTENT_METRICS,
    slices: Sequence[Slice] = (TOTAL, CITY, DAY_PART),
) -> DataFrame:
    """Compute daily feed metrics from custom metric formulas and slice definitions."""
    events = Warehouse(spark, data_dir).feed_activity()
    return evaluate_formulas(events, [event_date()], metrics, slices)


def activity_rollup_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a gap-filled 15-minute rollup of six metrics from both logs."""
    return rollups.write_rollup(Warehouse(spark, data_dir), Store.scratch(spark))


def user_activity_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows, likes, views and sent messages per user and 15-minute bucket."""
    return aggregate_per_user(Warehouse(spark, data_dir).activity(), event_bucket())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily users of the feed only, the messenger only and both, per monitored slice level."""
    return audience.compute_audience_split(
        Warehouse(spark, data_dir).activity(), MONITORED_SLICES
    )


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user counts over the rolling seven-day window ending on each date."""
    return audience.compute_rolling_audience(Warehouse(spark, data_dir).activity())


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and daily active feed users overall, by operating system and by city."""
    activity = Warehouse(spark, data_dir).feed_activity()
    return audience.estimate_active_users(activity, [*MONITORED_SLICES, CITY])


def approx_weekly_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7- and 28-day active users from stored daily sketches."""
    store = Store.scratch(spark)
    rollups.update_audience_sketches(Warehouse(spark, data_dir), store)
    return rollups.read_rolling_audience(store)
