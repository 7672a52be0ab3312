"""Entry points that run each streaming job to completion over a warehouse's event logs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.monitoring.baselines import VALUE_COLUMNS
from tallyglass.periods import WEEK
from tallyglass.plans.detectors import DELAY_MONITORS, FORMULA_MONITORS
from tallyglass.plans.scenario import BUSINESS_ZONE
from tallyglass.sources.alert_log import EVALUATION_KEY
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming import running, verdicts
from tallyglass.streaming.base import StreamJob
from tallyglass.streaming.iqr_monitor import IqrMonitor
from tallyglass.streaming.monitor import MonitorStream
from tallyglass.streaming.replay import deliveries_by_load_time, replay


def stream_rollup_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both logs into 15-minute buckets with exact distinct user counts, including all late data."""
    return _run_stream_job(running.RollupStream, spark, data_dir)


def stream_sliding_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monitor's baselines over 45-minute windows that slide every 15 minutes."""
    return _run_stream_job(running.BaselineStream, spark, data_dir)


def stream_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who appear in both streams on the same date."""
    return _run_stream_job(running.OverlapStream, spark, data_dir)


def stream_experiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming Welch's t-test on per-user CTR for every registered experiment."""
    return _run_stream_job(running.ExperimentStream, spark, data_dir)


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts emitted for each feed bucket when it closed."""
    return _run_stream_job(verdicts.ClosedBucketStream, spark, data_dir)


def stream_iqr_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run interquartile-range (IQR) anomaly detection on each feed bucket as it closes."""
    return _run_stream_job(verdicts.IqrStream, spark, data_dir)


def stream_day_ago_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run day-over-day anomaly detection on each feed bucket as it closes."""
    return _run_stream_job(verdicts.DayAgoStream, spark, data_dir)


def stream_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard monitors on both streams and return the evaluation log."""
    evaluations = _run_stream_job(MonitorStream, spark, data_dir)
    return evaluations.select(*EVALUATION_KEY, *VALUE_COLUMNS, "is_alert")


def stream_formula_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monitors with formula-defined metrics and slices on both streams and return the evaluation log."""
    evaluations = _replay_stream_job(
        MonitorStream.with_routing, spark, data_dir, monitors=FORMULA_MONITORS
    )
    return evaluations.select(*EVALUATION_KEY, *VALUE_COLUMNS, "is_alert")


def stream_percentile_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evaluation log for median and p95 ingestion delay, using rows loaded before each bucket closed."""
    evaluations = _replay_stream_job(
        MonitorStream.with_routing, spark, data_dir, monitors=DELAY_MONITORS
    )
    return evaluations.select(*EVALUATION_KEY, *VALUE_COLUMNS, "is_alert")


def stream_iqr_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming IQR alerts for six metrics, overall and per city, using dates in the business time zone."""
    return _replay_stream_job(IqrMonitor, spark, data_dir, zone=BUSINESS_ZONE)


def _replay_stream_job(
    job: Callable[..., StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    deliveries = deliveries_by_load_time(Warehouse(spark, data_dir), every=2 * WEEK)
    return replay(deliveries, partial(job, store=Store.scratch(spark), **options))


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(Warehouse(spark, data_dir), Store.scratch(spark)).run_to_end()
