"""Test that stages holding rows in memory scale their task count with input size without changing results."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyglass import sizing
from tallyglass.functions.clock import event_date
from tallyglass.operators.metrics.formulas import evaluate_formulas
from tallyglass.operators.metrics.slices import CITY, TOTAL
from tallyglass.operators.monitoring.summaries import summarize
from tallyglass.periods import BUCKET, DAY
from tallyglass.plans import (
    detectors,
    detectors_sql,
    loading,
    loading_sql,
    metrics,
    metrics_sql,
    streams,
    streams_sql,
)
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.monitor import MonitorStream
from tests.building import MINUTE, parse_utc, feed_row, message_row, write_tables
from tests.comparing import assert_tables_equal, run_sql
from tests.work import recorded_work

ROWS_PER_TASK = 20
ROWS_PER_WRITER = 30
NOON = parse_utc("2024-01-22 12:00")
BUCKETS = (NOON - DAY - BUCKET, NOON - DAY, NOON)
USERS = range(50)
N_VISITS = len(BUCKETS) * len(USERS)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(sizing, "ROWS_PER_WRITER", ROWS_PER_WRITER)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write synthetic logs with two views, one like and one message per user per bucket."""
    visits = [
        (event_time, user_id, event_time + user_id * MINUTE / 4)
        for event_time in BUCKETS
        for user_id in USERS
    ]
    feed = [
        feed_row(event_time, user_id, action, post_id=user_id, loaded_at=loaded_at)
        for event_time, user_id, loaded_at in visits
        for action in ("view", "view", "like")
    ]
    messages = [
        message_row(event_time, user_id, receiver_id=user_id, loaded_at=loaded_at)
        for event_time, user_id, loaded_at in visits
    ]
    return write_tables(
        tmp_path_factory.mktemp("busy"), feed_actions=feed, message_actions=messages
    )


@pytest.fixture
def shuffles_of(spark, busy_dir):
    """Provide a function that checks a query against its SQL and returns shuffle partition counts.

    Shuffles are grouped by their first two keys, keeping the largest count in each group.
    """

    def get_partition_counts(query, sql: str) -> Counter:
        with recorded_work(spark) as work:
            assert_tables_equal(query(spark, busy_dir), run_sql(sql, busy_dir))
        partition_counts = Counter()
        for keys, n_partitions in re.findall(
            r"Arguments: \w+partitioning\((.*), (\d+)\), ", "\n".join(work.plans)
        ):
            partition_counts |= {
                tuple(re.findall(r"(\w+)#", keys)[:2]): int(n_partitions)
            }
        return partition_counts

    return get_partition_counts


def get_partial_agg_task_counts(plan: str) -> set[int]:
    """Return the task counts that a plan uses for partial aggregation of events."""
    return set(
        map(int, re.findall(r"direct_shuffle_partition_id\(_task#\d+\), (\d+)", plan))
    )


def test_rows_with_equal_partition_and_sort_keys_are_split_across_writers(spark, store):
    df = spark.range(10 * ROWS_PER_WRITER).selectExpr("id", "1 AS day", "12 AS hour")
    store.replace_partitions("crowded", df, ["day"], ["hour"], n_rows=df.count())
    stored_df = store.read("crowded", df.schema)
    assert_tables_equal(stored_df, df)
    assert (
        max(
            n_rows
            for _, n_rows in stored_df.groupBy(F.input_file_name()).count().collect()
        )
        <= 2 * ROWS_PER_WRITER
    )


def test_streaming_monitor_repartitions_summaries(shuffles_of):
    partition_counts = shuffles_of(
        streams.stream_monitor, streams_sql.EVALUATIONS_AT_CLOSE
    )
    assert partition_counts["event_date", "bucket_time"] == math.ceil(
        4 * N_VISITS / ROWS_PER_WRITER
    )
    assert partition_counts["member", "part"] == math.ceil(3 * N_VISITS / ROWS_PER_TASK)


def test_sliding_baselines_repartition_visits(shuffles_of):
    partition_counts = shuffles_of(
        streams.stream_sliding_baseline, streams_sql.SLIDING_BASELINES
    )
    assert partition_counts["user_id", "log_name"] == math.ceil(
        2 * N_VISITS / ROWS_PER_TASK
    )


def test_running_rollup_repartitions_users_before_writing(shuffles_of):
    partition_counts = shuffles_of(
        streams.stream_rollup_15m, streams_sql.RUNNING_ROLLUP
    )
    assert partition_counts["event_date", "slot"] == math.ceil(
        2 * N_VISITS / ROWS_PER_WRITER
    )


def test_audit_repartitions_rows(shuffles_of):
    partition_counts = shuffles_of(loading.event_log_audit, loading_sql.LOG_AUDIT)
    assert partition_counts["event_time", "user_id"] == math.ceil(
        3 * N_VISITS / ROWS_PER_TASK
    )


def test_formula_monitor_repartitions_windowed_distinct_values(shuffles_of):
    partition_counts = shuffles_of(
        detectors.formula_monitor_job, detectors_sql.FORMULA_MONITOR_LOG
    )
    assert partition_counts["_count_0", "_count_2"] == math.ceil(
        4 * N_VISITS / ROWS_PER_TASK
    )


def test_streaming_percentiles_repartition_window_values(shuffles_of):
    partition_counts = shuffles_of(
        streams.stream_percentile_monitor, streams_sql.DELAY_EVALUATIONS_AT_CLOSE
    )
    assert partition_counts["bucket_time", "days_ago"] >= 4 * N_VISITS / ROWS_PER_TASK
    assert partition_counts[("_cell",)] == partition_counts["bucket_time", "days_ago"]


def test_formula_metrics_repartition_distinct_values(shuffles_of):
    partition_counts = shuffles_of(
        metrics.custom_metrics_by_slice, metrics_sql.CONTENT_METRICS_BY_LEVEL
    )
    assert partition_counts["event_date", "slice"] == math.ceil(
        3 * N_VISITS / ROWS_PER_TASK
    )


def test_replay_repartitions_copied_logs(shuffles_of):
    partition_counts = shuffles_of(
        streams.stream_formula_monitor, streams_sql.FORMULA_EVALUATIONS_AT_CLOSE
    )
    assert partition_counts["delivery", "event_time"] == math.ceil(
        3 * N_VISITS / ROWS_PER_WRITER
    )


def test_formula_metrics_repartition_events_before_aggregating(spark, busy_dir):
    result_df = metrics.custom_metrics_by_slice(spark, busy_dir)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    nodes_after_scan = re.findall("Exchange|HashAggregate|Expand", plan)[::-1]
    assert nodes_after_scan[:4] == [
        "Exchange",
        "HashAggregate",
        "HashAggregate",
        "Expand",
    ]
    assert get_partial_agg_task_counts(plan) == {
        math.ceil(3 * N_VISITS / ROWS_PER_TASK)
    }
    assert_tables_equal(
        result_df, run_sql(metrics_sql.CONTENT_METRICS_BY_LEVEL, busy_dir)
    )


def test_repartitioned_formula_metrics_preserve_nulls_and_duplicates(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        sizing,
        "ROWS_PER_TASK",
        Warehouse(spark, awkward_dir).feed_activity().count() // 5,
    )
    result_df = metrics.custom_metrics_by_slice(spark, awkward_dir)
    assert_tables_equal(
        result_df, run_sql(metrics_sql.CONTENT_METRICS_BY_LEVEL, awkward_dir)
    )


def test_distinct_value_in_multiple_input_partitions_is_counted_once(spark, busy_dir):
    events_df = Warehouse(spark, busy_dir).feed_activity().repartition(7)
    result_df = evaluate_formulas(
        events_df,
        [event_date()],
        metrics.CONTENT_METRICS,
        [TOTAL, CITY, metrics.DAY_PART],
    )
    assert_tables_equal(
        result_df, run_sql(metrics_sql.CONTENT_METRICS_BY_LEVEL, busy_dir)
    )


def test_skewed_key_is_aggregated_across_multiple_tasks(spark):
    n_rows = 10 * ROWS_PER_TASK
    df = spark.range(n_rows, numPartitions=10).selectExpr(
        "1 AS member", "id % 2 AS level"
    )
    sums_df = sizing.compute_partial_sums(
        df, ["member"], ["level"], [F.count("*").alias("n")], n_rows
    )
    rows_per_partition = [
        count for _, count in sums_df.groupBy(F.spark_partition_id()).sum("n").collect()
    ]
    assert sum(rows_per_partition) == n_rows and max(rows_per_partition) <= n_rows / 2


@pytest.mark.parametrize(
    ("n_events", "n_tasks"), [(3_000, 150), (30_000, 200), (60_000, 300)]
)
def test_partial_agg_tasks_reach_max_size_before_exceeding_shuffle_bypass_threshold(
    spark, monkeypatch, n_events, n_tasks
):
    monkeypatch.setattr(sizing, "MAX_EVENTS_PER_TASK", 10 * ROWS_PER_TASK)
    sums_df = sizing.compute_partial_sums(
        spark.range(n_events), ["id"], [], [F.count("*")], n_events
    )
    assert get_partial_agg_task_counts(
        sums_df._jdf.queryExecution().executedPlan().toString()
    ) == {n_tasks}


def test_streaming_formulas_repartition_events_without_changing_summaries(
    spark, busy_dir, store
):
    warehouse = Warehouse(spark, busy_dir)
    history = MonitorStream(warehouse, store, detectors.FORMULA_MONITORS).history
    with recorded_work(spark) as work:
        history.add(warehouse.activity(), 0)
    assert get_partial_agg_task_counts("\n".join(work.plans)) == {
        math.ceil(4 * N_VISITS / ROWS_PER_TASK)
    }
    parts_by_id = {part_id: part for part, part_id in history.numbers.items()}
    assert_tables_equal(history.read([]), summarize(warehouse.activity(), parts_by_id))
