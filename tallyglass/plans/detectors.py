"""Single runs and full-history replays of the day-ago, interquartile range (IQR) and seasonal anomaly detectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.jobs import alerts, monitor
from tallyglass.operators.metrics.catalog import CATALOG, CORE_FEED_METRICS, FEED_COUNTS
from tallyglass.operators.metrics.formulas import Formula
from tallyglass.operators.metrics.rollup import activity_rollup, to_series
from tallyglass.operators.metrics.slices import CITY, MONITORED_SLICES, TOTAL, Slice
from tallyglass.operators.monitoring import backtests, baselines
from tallyglass.operators.monitoring.baselines import VALUE_COLUMNS
from tallyglass.operators.monitoring.day_ago import (
    detect_day_ago_anomalies,
    with_day_ago_value,
)
from tallyglass.operators.monitoring.freshness import replay_runs
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.monitors import evaluate_history
from tallyglass.operators.monitoring.seasonal import (
    DIFF_COLUMNS,
    STANDARD_THRESHOLD,
    is_anomalous,
    with_diffs,
)
from tallyglass.operators.monitoring.watch_list import Monitor, WatchList
from tallyglass.plans.metrics import (
    CONTENT_METRICS,
    LIKERS,
    LOADING_DELAYS,
    PLATFORM,
    RECEIVERS,
    VIEWS_PER_POST,
)
from tallyglass.plans.scenario import AS_OF, ON_CALL
from tallyglass.sources.alert_log import EVALUATION_KEY, SERIES_KEY
from tallyglass.sources.outbox import read_outbox
from tallyglass.sources.schemas import FEED
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

FORMULA_MONITORS = (
    Monitor(1, TOTAL, (LIKERS, VIEWS_PER_POST, RECEIVERS), STANDARD_THRESHOLD),
    Monitor(2, PLATFORM, (LIKERS, VIEWS_PER_POST, RECEIVERS), STANDARD_THRESHOLD),
)
DELAY_MONITORS = tuple(
    Monitor(monitor_id, slice_, LOADING_DELAYS, STANDARD_THRESHOLD)
    for monitor_id, slice_ in enumerate(MONITORED_SLICES, start=1)
)


def day_ago_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the day-ago alert, comparing feed users in the last closed bucket with the same bucket yesterday."""
    return alerts.run_day_ago_alert(
        Warehouse(spark, data_dir), Store.scratch(spark), AS_OF
    )


def day_ago_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bucket of the six rollup metrics with the same bucket a day earlier."""
    return detect_day_ago_anomalies(
        with_day_ago_value(activity_rollup(Warehouse(spark, data_dir).activity()))
    )


def iqr_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the IQR alerts on the last closed bucket of the six rollup metrics."""
    return alerts.run_iqr_alerts(
        Warehouse(spark, data_dir), Store.scratch(spark), AS_OF
    )


def iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data with rolling quartiles and centered bands for the six rollup metrics."""
    return IqrDetector().bands(
        to_series(activity_rollup(Warehouse(spark, data_dir).activity()))
    )


def iqr_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each bucket with the IQR detector as of the time the bucket closed."""
    return IqrDetector().judge(
        to_series(activity_rollup(Warehouse(spark, data_dir).activity()))
    )


def iqr_alerts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR alerts for feed users, likes and views per city."""
    return IqrDetector().alerts_by(
        Warehouse(spark, data_dir).feed_activity(), "city", FEED_COUNTS
    )


def seasonal_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard monitors once: evaluate the latest closed bucket, log the results and send notifications."""
    evaluations = monitor.run_monitor(
        Warehouse(spark, data_dir), Store.scratch(spark), AS_OF
    )
    return evaluations.drop("metric_name")


def monitor_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up the standard monitors after a restart by evaluating today's buckets that are not yet logged."""
    evaluations = monitor.catch_up(
        Warehouse(spark, data_dir), Store.scratch(spark), AS_OF
    )
    return evaluations.drop("metric_name")


def monitor_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the standard monitors' full alert log from the events, applying the cooldown."""
    evaluations = monitor.rebuild_log(Warehouse(spark, data_dir), Store.scratch(spark))
    return evaluations.drop("metric_name")


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog metric and its day-ago and week-ago baselines per monitored level and bucket."""
    activity = Warehouse(spark, data_dir).activity()
    return baselines.compute_historical_values(activity, MONITORED_SLICES, CATALOG)


def seasonal_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag seasonal anomalies per catalog metric, monitored level and bucket (default threshold, no cooldown)."""
    watch_list = WatchList.of(spark, _build_monitors(MONITORED_SLICES, tuple(CATALOG)))
    return evaluate_history(Warehouse(spark, data_dir).activity(), watch_list).select(
        *EVALUATION_KEY,
        *VALUE_COLUMNS,
        *DIFF_COLUMNS,
        F.col("stray").cast("int").alias("is_alert"),
    )


def seasonal_alerts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets where a city's feed metrics deviate from both baselines."""
    activity = Warehouse(spark, data_dir).feed_activity()
    metric_values = with_diffs(
        baselines.compute_sparse_level_values(activity, [CITY], CORE_FEED_METRICS)
    )
    return metric_values.filter(is_anomalous(STANDARD_THRESHOLD)).select(
        F.col("group_level").alias("city"),
        "metric",
        "bucket_time",
        *VALUE_COLUMNS,
        *DIFF_COLUMNS,
    )


def custom_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets where formula-defined metrics deviate from both baselines."""
    watch_list = WatchList.of(
        spark,
        _build_monitors(
            MONITORED_SLICES, CONTENT_METRICS, threshold=STANDARD_THRESHOLD
        ),
    )
    anomalies = evaluate_history(
        Warehouse(spark, data_dir).feed_activity(), watch_list
    ).filter("stray")
    return anomalies.select(*EVALUATION_KEY, *VALUE_COLUMNS, *DIFF_COLUMNS)


def formula_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor formula-defined metrics and slices, returning all evaluations with each alert's recipient."""
    store = Store.scratch(spark)
    evaluations = monitor.judge_new_buckets(
        Warehouse(spark, data_dir), store, FORMULA_MONITORS, recipient=ON_CALL
    )
    return (
        evaluations.withColumn("subject", F.array(*SERIES_KEY))
        .join(read_outbox(store), ["bucket_time", "subject"], "left")
        .select(*EVALUATION_KEY, *VALUE_COLUMNS, "is_alert", "recipient")
    )


def percentile_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the p50 and p95 ingestion delay of both event logs and return all evaluations."""
    evaluations = monitor.judge_new_buckets(
        Warehouse(spark, data_dir), Store.scratch(spark), DELAY_MONITORS
    )
    return evaluations.select(*EVALUATION_KEY, *VALUE_COLUMNS, "is_alert")


def configured_monitors_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the full history with the monitors in the settings table. Invalid settings are logged."""
    warehouse = Warehouse(spark, data_dir)
    return evaluate_history(
        warehouse.activity(), monitor.configured_monitors(warehouse)
    ).select(
        "monitor_id",
        "group_level",
        "metric",
        "bucket_time",
        *VALUE_COLUMNS,
        F.col("stray").cast("int").alias("is_alert"),
    )


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buckets flagged by each combination of the three detectors for feed users, likes and views."""
    return backtests.compare_detectors(
        Warehouse(spark, data_dir).feed_activity(), FEED_COUNTS
    )


def seasonal_weights_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-city regression weights that predict views from the two baselines, using non-anomalous buckets."""
    return backtests.fit_baseline_weights(
        Warehouse(spark, data_dir).feed_activity(), "city"
    )


def latest_closed_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bucket each scheduled run would have evaluated. A growing lag indicates stalled ingestion."""
    return replay_runs(Warehouse(spark, data_dir).log(FEED))


def _build_monitors(
    slices: Sequence[Slice], metrics: tuple[str | Formula, ...], **settings
) -> list[Monitor]:
    return [
        Monitor(monitor_id, slice_, metrics, **settings)
        for monitor_id, slice_ in enumerate(slices, start=1)
    ]
