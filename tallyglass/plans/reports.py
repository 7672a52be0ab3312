"""Daily KPI reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyglass.jobs import reports as jobs
from tallyglass.jobs.business_days import report_business_days
from tallyglass.operators.metrics import reports
from tallyglass.periods import Period
from tallyglass.plans.scenario import AS_OF, BUSINESS_ZONE
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

REPORT_WEEK = Period.days_before(AS_OF, jobs.REPORT_DAYS)


def feed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily feed report, comparing yesterday with the previous day and the report week's first day."""
    return jobs.run_feed_report(Warehouse(spark, data_dir), Store.scratch(spark), AS_OF)


def app_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily app report, covering eleven feed and messenger metrics for the last seven days."""
    return jobs.run_app_report(Warehouse(spark, data_dir), Store.scratch(spark), AS_OF)


def report_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the app report for every date and city to CSV and read it back."""
    return jobs.export_report_history(Warehouse(spark, data_dir), Store.scratch(spark))


def business_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics and alerts in the business time zone (UTC+3)."""
    return report_business_days(
        Warehouse(spark, data_dir), Store.scratch(spark), BUSINESS_ZONE
    )


def retention_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retention report, counting each daily cohort's active users on each subsequent day."""
    return jobs.run_retention_report(Warehouse(spark, data_dir), Store.scratch(spark))


def feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed users, likes, views and CTR for the last seven days."""
    return reports.feed_report(Warehouse(spark, data_dir).feed_activity(REPORT_WEEK))


def messenger_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily senders, messages and messages per sender for the last seven days."""
    return reports.messenger_report(
        Warehouse(spark, data_dir).message_activity(REPORT_WEEK)
    )


def report_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the app report's notification message without posting it."""
    report = reports.app_report(Warehouse(spark, data_dir).activity(REPORT_WEEK))
    return reports.digest(report, "App report", jobs.APP_DASHBOARDS)


def change_vs_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each earlier day's report metrics against the latest complete day as the baseline."""
    activity = Warehouse(spark, data_dir).activity(Period.until(REPORT_WEEK.end))
    return reports.compare_with_latest(
        reports.app_report(activity), reports.APP_REPORT_METRICS
    )


def kpi_scorecard_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app scorecard with the latest value and two comparisons for each of eight metrics."""
    report = reports.app_report(Warehouse(spark, data_dir).activity(REPORT_WEEK))
    return reports.scorecard_by_metric(report, reports.APP_SCORECARD_METRICS)


def kpi_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report metric by date, with its values from one day and one week earlier."""
    report = reports.app_report(Warehouse(spark, data_dir).activity())
    return reports.trend_series(report, reports.APP_REPORT_METRICS)
