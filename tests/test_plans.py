"""Tests for the physical plan properties that determine whether queries scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from tallyglass.operators import joins
from tallyglass.plans import (
    alerts,
    detectors,
    experiments,
    metrics,
    reports,
    validation,
)
from tests.building import parse_utc


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def large_table_planning(spark):
    """Disable automatic broadcast joins so Spark plans as it would for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.feed_daily_report, "event_time user_id action"),
        (experiments.user_ctr, "event_time user_id action exp_group"),
        (experiments.group_summary, "event_time user_id action exp_group"),
        (alerts.intraday_overlay, "event_time user_id action os"),
    ],
)
def test_scan_pushes_down_time_filters_and_prunes_columns(
    spark, sample_dir, query, columns
):
    [scan] = re.findall(
        r"FileScan .*feed_actions.*", get_executed_plan(query(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(event_time" in scan and "LessThan(event_time" in scan
    assert re.findall(r"(\w+):", scan.split("ReadSchema: struct")[1]) == columns.split()


@pytest.mark.parametrize(
    "query",
    [
        reports.kpi_trend_series,
        metrics.metrics_by_slice,
        metrics.custom_metrics_by_slice,
        metrics.weekly_active_users,
        metrics.approx_active_users,
        detectors.iqr_anomaly,
        experiments.smoothed_ctr,
        experiments.linearized_likes,
        experiments.metric_histogram,
        experiments.welch_ttest,
        experiments.approx_mann_whitney,
        experiments.experiment_messenger_guardrail,
    ],
)
def test_query_scans_feed_once_and_stays_distributed_in_jvm(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert len(re.findall(r"FileScan .*feed_actions", plan)) == 1
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "query", [metrics.custom_metrics_by_slice, detectors.custom_metric_alerts]
)
def test_formula_events_are_aggregated_before_slice_and_window_expansion(
    spark, sample_dir, query
):
    nodes = re.findall(
        r"HashAggregate|Expand|Generate \w+|FileScan",
        get_executed_plan(query(spark, sample_dir)),
    )
    nodes_after_scan = nodes[: nodes.index("FileScan")][::-1]
    assert nodes_after_scan[:4] == [
        "Generate explode",
        "HashAggregate",
        "HashAggregate",
        "Expand",
    ]


def test_fold_assignment_window_is_partitioned_by_hash_range(spark, sample_dir):
    plan = get_executed_plan(validation.stratified_kfold_assign(spark, sample_dir))
    assert re.search(r"Window .*\[masked#\d+, _range#\d+L\], \[_hash", plan)
    assert "SinglePartition" not in plan and "features" not in plan


@pytest.mark.parametrize("max_groups", [3, joins.BROADCAST_ROW_LIMIT + 1, None])
def test_group_aggregates_are_broadcast_only_within_the_limit(spark, max_groups):
    df = spark.range(30).withColumn("key", F.col("id") % 3)
    joined_df = joins.with_group_aggregates(
        df, ["key"], F.count("*").alias("n"), max_groups=max_groups
    )
    assert ("Broadcast" in get_executed_plan(joined_df)) == (max_groups == 3)
    assert [row.n for row in joined_df.collect()] == [10] * 30
