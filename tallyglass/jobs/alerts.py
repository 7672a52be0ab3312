"""Batch jobs for the two stateless anomaly detectors, meant to be scheduled every 15 minutes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import hour_minute
from tallyglass.operators.metrics.catalog import CATALOG
from tallyglass.zones import UTC_ZONE, Zone
from tallyglass.operators.metrics.rollup import (
    aggregate_bucket_measures,
    fill_buckets,
    period_buckets,
    to_series,
    with_ctr_pct,
)
from tallyglass.operators.monitoring.day_ago import (
    DAY_AGO_THRESHOLD,
    detect_day_ago_anomalies,
    with_day_ago_value,
)
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.notifications import (
    format_day_ago_messages,
    format_iqr_messages,
)
from tallyglass.periods import BUCKET, DAY, Period, floor_to_bucket
from tallyglass.session import materialize
from tallyglass.sources import outbox
from tallyglass.sources.activity import to_activity
from tallyglass.sources.schemas import FEED
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse


def run_iqr_alerts(
    warehouse: Warehouse,
    store: Store,
    as_of: datetime,
    detector: IqrDetector = IqrDetector(),
    recipient: str | None = None,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Check six metrics in the last closed bucket against IQR bands from their recent history.

    For each alert, write the metric's time series and bands since yesterday, and enqueue a notification.
    """
    period = zone.since_yesterday(floor_to_bucket(as_of))
    target_bucket = period.end - BUCKET
    series = materialize(to_series(_build_rollup(warehouse.activity(period), period)))
    results = materialize(
        detector.judge(series).filter(F.col("bucket_time") == target_bucket)
    )

    alerts = format_iqr_messages(results, zone)
    charts = detector.bands(series.join(alerts, "metric", "left_semi"))
    _write_charts(store, "iqr_charts", charts, target_bucket)
    outbox.enqueue_messages(store, "iqr_alert", alerts, ["metric"], recipient)
    return _move_metric_first(results)


def run_day_ago_alert(
    warehouse: Warehouse,
    store: Store,
    as_of: datetime,
    metric: str = "users_feed",
    threshold: float = DAY_AGO_THRESHOLD,
    recipient: str | None = None,
    zone: Zone = UTC_ZONE,
) -> DataFrame:
    """Compare one metric in the last closed bucket with the same bucket yesterday.

    ``metric`` must be a catalog metric or ``ctr_pct``. On an alert, write yesterday's and today's time series
    and enqueue a notification.
    """
    if metric not in (valid_metrics := [*CATALOG, "ctr_pct"]):
        raise ValueError(
            f"unknown metric {metric!r}; choose from {', '.join(valid_metrics)}"
        )
    chart_period = zone.since_yesterday(floor_to_bucket(as_of))
    target_bucket = chart_period.end - BUCKET
    period = Period(min(chart_period.start, target_bucket - DAY), chart_period.end)
    log_name = CATALOG[metric].log_name if metric in CATALOG else FEED
    rollup = _build_rollup(
        to_activity({log_name: warehouse.log(log_name, period)}), period
    )
    if metric not in rollup.columns:
        rollup = rollup.withColumn(metric, F.expr(CATALOG[metric].value_sql()))
    series = materialize(with_day_ago_value(rollup, [metric]))
    result = detect_day_ago_anomalies(
        series.filter(F.col("bucket_time") == target_bucket), threshold
    )

    alert = format_day_ago_messages(result, zone)
    charts = series.join(alert, "metric", "left_semi").select(
        "metric",
        "bucket_time",
        zone.date("bucket_time").alias("event_date"),
        hour_minute(zone.wall_clock("bucket_time")).alias("hour_min"),
        "value",
    )
    _write_charts(store, "day_ago_charts", charts, target_bucket)
    outbox.enqueue_messages(store, "day_ago_alert", alert, ["metric"], recipient)
    return _move_metric_first(result)


def _build_rollup(activity: DataFrame, period: Period) -> DataFrame:
    buckets = period_buckets(activity.sparkSession, period)
    return with_ctr_pct(fill_buckets(aggregate_bucket_measures(activity), buckets))


def _write_charts(
    store: Store, table: str, charts: DataFrame, judged: datetime
) -> None:
    charts_with_bucket = charts.withColumn(
        "alert_bucket", F.lit(f"{judged:%Y-%m-%dT%H%M}")
    )
    store.replace_partitions(table, charts_with_bucket, ["alert_bucket", "metric"])


def _move_metric_first(results: DataFrame) -> DataFrame:
    return results.select("metric", *results.drop("metric").columns)
