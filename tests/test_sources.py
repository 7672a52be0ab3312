import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from tallyglass.periods import DAY, Period
from tallyglass.plans.loading import event_preview
from tallyglass.session import create_local_df, get_shared_dir
from tallyglass.sources import outbox
from tallyglass.sources.alert_log import EVALUATION_KEY, AlertLog
from tallyglass.sources.schemas import ALERTS_LOG, FEED, FEED_ACTIONS, SchemaError
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import CatalogWarehouse
from tests.building import parse_utc, feed_row, make_alert_log_row
from tests.comparing import assert_tables_equal, rows_of, run_sql


def test_schema_check_reports_all_errors(awkward):
    invalid_df = (
        awkward.log(FEED)
        .drop("action")
        .withColumn("user_id", F.col("user_id").cast("string"))
    )
    with pytest.raises(
        SchemaError, match="user_id should be bigint but is string; action .* missing"
    ):
        FEED_ACTIONS.check(invalid_df)


def test_preview_returns_ten_unmodified_rows_from_current_date(spark, sample_dir):
    preview_rows = rows_of(event_preview(spark, sample_dir))
    source_rows = rows_of(run_sql("FROM feed_actions", sample_dir))
    assert len(preview_rows) == 10
    assert all(
        preview_rows.count(row) <= source_rows.count(row)
        and row[0].date() == date(2024, 1, 30)
        for row in preview_rows
    )


def test_preview_end_time_is_exclusive(spark, warehouse_of):
    times = [
        "2024-01-29 23:59:59",
        "2024-01-30",
        "2024-01-30 19:06:59",
        "2024-01-30 19:07",
    ]
    warehouse = warehouse_of(
        feed_actions=[feed_row(parse_utc(time), n) for n, time in enumerate(times)]
    )
    assert sorted(
        row.user_id for row in event_preview(spark, warehouse.location).collect()
    ) == [1, 2]


def test_snapshot_ignores_files_that_arrive_later(warehouse_of):
    warehouse = warehouse_of(feed_actions=[feed_row(parse_utc("2024-01-30"), 1)])
    snapshot = warehouse.snapshot(FEED_ACTIONS)
    warehouse_of(feed_actions=[feed_row(parse_utc("2024-01-30"), 2)])
    assert (snapshot.log(FEED).count(), warehouse.log(FEED).count()) == (1, 2)


def test_reads_tables_from_catalog(spark, awkward):
    spark.sql("CREATE DATABASE app")
    awkward.log(FEED).write.saveAsTable("app.feed_actions")
    catalog = CatalogWarehouse(spark, "app")
    period = Period.days_before(parse_utc("2024-01-30"), 7)
    assert_tables_equal(catalog.feed_activity(period), awkward.feed_activity(period))
    assert catalog.stream(FEED).isStreaming


def test_replace_partitions_preserves_other_partitions(spark, store):
    store.replace(
        "table",
        create_local_df(spark, [(1, 1), (2, 2)], "value int, part int"),
        ["part"],
    )
    store.replace_partitions(
        "table", create_local_df(spark, [(20, 2)], "value int, part int"), ["part"]
    )
    assert rows_of(store.read("table", "value int, part int")) == [(1, 1), (20, 2)]


def test_append_ignores_uncommitted_files_from_killed_run(spark, store):
    store.append("table", spark.range(1, numPartitions=1))
    table_dir = Path(store.path("table"))
    stale_task_dir = (
        table_dir / "_temporary" / "0" / "task_202401300000000000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("*.parquet")), stale_task_dir / "part-leftover.parquet"
    )
    store.append("table", spark.range(1, 2))
    assert rows_of(store.read("table", "id bigint")) == [(0,), (1,)]


def test_alert_log_deduplicates_by_key_and_keeps_rows_intact(awkward, store):
    alerts_df = awkward.table(ALERTS_LOG).fillna(-1)
    log = AlertLog(store)
    log.append(alerts_df.filter(F.col("bucket_time") < parse_utc("2024-01-23 15:00")))
    log.append(alerts_df)
    stored = log.read().toArrow()
    assert set(rows_of(stored)) <= set(rows_of(alerts_df))
    expected_df = alerts_df.groupBy(*EVALUATION_KEY).agg(
        F.max("is_alert").alias("is_alert")
    )
    assert_tables_equal(stored.select(expected_df.columns), expected_df)

    log.append(alerts_df.withColumn("is_alert", F.lit(9)))
    assert_tables_equal(log.read(), stored)
    assert log.newest_bucket(since=date(2024, 1, 30)) == parse_utc("2024-01-30 16:45")
    assert log.newest_bucket(since=date(2024, 1, 31)) is None


def test_overlapping_batches_insert_each_evaluation_once_and_prefer_alerts(
    warehouse_of, store
):
    noon = parse_utc("2024-01-30 12:00")
    log = AlertLog(store)
    log.append(
        warehouse_of(alerts_log=[make_alert_log_row(noon - DAY, 0)]).table(ALERTS_LOG)
    )
    second_batch = [
        make_alert_log_row(noon - DAY, 1),
        make_alert_log_row(noon, 0),
        make_alert_log_row(noon, 1, day_0_value=0.5),
    ]
    log.append(warehouse_of(alerts_log=second_batch).table(ALERTS_LOG))
    assert rows_of(log.read().select("is_alert", "day_0_value")) == [(0, 1.0), (1, 0.5)]


def test_alert_log_rejects_batch_with_invalid_schema(awkward, store):
    with pytest.raises(SchemaError):
        AlertLog(store).append(awkward.table(ALERTS_LOG).drop("metric_name"))
    assert not store.exists("alert_log")


def test_outbox_deduplicates_by_topic_time_and_subject(spark, store):
    def enqueue(topic, bucket_time, subject, message):
        schema = "bucket_time timestamp, metric string, message string"
        outbox.enqueue_messages(
            store,
            topic,
            create_local_df(spark, [(bucket_time, subject, message)], schema),
            ["metric"],
        )

    noon = parse_utc("2024-01-30 12:00")
    enqueue("one", noon, "a", "first")
    enqueue("one", noon, "a", "reworded")
    enqueue("one", noon, "b", "other subject")
    enqueue("one", noon + DAY, "a", "other time")
    enqueue("two", noon, "a", "other topic")
    messages = sorted(row.message for row in outbox.read_outbox(store).collect())
    assert messages == ["first", "other subject", "other time", "other topic"]


def test_scratch_stores_get_unique_paths_under_shared_dir(spark):
    first = Store.scratch(spark)
    second = Store.scratch(spark)
    assert first.location != second.location
    assert first.location.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
