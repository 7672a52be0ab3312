"""Post-alert queries: notifications, drill-downs, and monitor tuning based on the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.jobs.monitor import report_incidents, send_notifications
from tallyglass.operators.metrics.catalog import CORE_FEED_METRICS
from tallyglass.operators.metrics.slices import ANY_OS, CITY, MONITORED_SLICES, TOTAL
from tallyglass.operators.monitoring import drilldown, log_analysis
from tallyglass.plans.scenario import AS_OF
from tallyglass.sources.schemas import ALERTS_LOG
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

SWEPT_THRESHOLD_PCTS = (10, 20, 30, 40, 50, 60, 70)
SWEPT_COOLDOWN_HOURS = (1, 3, 6, 24)


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create one outbox message per fired alert in the log, with its chart link and owners."""
    return send_notifications(Warehouse(spark, data_dir), Store.scratch(spark))


def intraday_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday values for today, yesterday and a week ago, per catalog metric and monitored level."""
    activity = Warehouse(spark, data_dir).activity(*drilldown.overlay_periods(AS_OF))
    return drilldown.build_intraday_overlay(activity, AS_OF, MONITORED_SLICES)


def alert_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each fired feed alert: its metric on that day, a day earlier and a week earlier."""
    warehouse = Warehouse(spark, data_dir)
    alert_log = warehouse.table(ALERTS_LOG)
    slices = [TOTAL, ANY_OS, CITY]
    alerts = drilldown.FiredAlerts.of(alert_log, slices, CORE_FEED_METRICS)
    return alerts.charts(warehouse.feed_activity(*alerts.chart_periods))


def alert_city_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities by absolute change for each fired alert on an additive metric."""
    warehouse = Warehouse(spark, data_dir)
    alert_log = warehouse.table(ALERTS_LOG)
    slices = [TOTAL, ANY_OS]
    alerts = drilldown.FiredAlerts.of(alert_log, slices, drilldown.ADDITIVE_METRICS)
    return alerts.top_cities(warehouse.activity(*alerts.breakdown_periods))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the alert log at the default threshold, marking each anomaly as fired or suppressed."""
    return log_analysis.replay_log(Warehouse(spark, data_dir).table(ALERTS_LOG))


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each logged series would have fired for each threshold and cooldown combination."""
    alert_log = Warehouse(spark, data_dir).table(ALERTS_LOG)
    return log_analysis.sweep_settings(
        alert_log, SWEPT_THRESHOLD_PCTS, SWEPT_COOLDOWN_HOURS
    )


def alert_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the health of each logged series: evaluations, reruns, missed runs, alerts and cooldown status."""
    return log_analysis.summarize_series_health(
        Warehouse(spark, data_dir).table(ALERTS_LOG), AS_OF
    )


def incident_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duration, peak deviation, recovery time and notification count of each logged incident."""
    return report_incidents(Warehouse(spark, data_dir), Store.scratch(spark))
