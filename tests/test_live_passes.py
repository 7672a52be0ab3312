"""Tests that the streaming monitors avoid redundant scans of each micro-batch and of their own tables."""

import re

from tallyglass.operators.metrics.slices import TOTAL
from tallyglass.operators.monitoring.watch_list import Monitor
from tallyglass.periods import BUCKET, DAY, HOUR, to_epoch
from tallyglass.plans import streams_sql
from tallyglass.plans.metrics import LIKERS
from tallyglass.plans.scenario import BUSINESS_ZONE
from tallyglass.sources.activity import union_logs
from tallyglass.sources.incremental import Revision
from tallyglass.sources.schemas import FEED, MESSAGES
from tallyglass.streaming.event_time import EventTimeMonitor
from tallyglass.streaming.iqr_monitor import IqrMonitor
from tallyglass.streaming.monitor import MonitorStream
from tests.building import MINUTE, parse_utc, feed_row, message_row
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import stopped_before_writing
from tests.work import recorded_work

NOON = parse_utc("2024-01-30 12:00")


def read_log_batch(warehouse):
    return union_logs({name: warehouse.log(name) for name in (FEED, MESSAGES)})


def count_table_scans(table: str, plans: list[str]) -> int:
    return sum(f"/{table}" in plan for plan in plans)


def test_iqr_monitor_scans_batch_once_and_stores_only_open_buckets(
    spark, warehouse_of, store
):
    steady_rows = [feed_row(NOON + n * BUCKET, 1) for n in range(5)]
    edge_case_rows = [
        feed_row(NOON + HOUR, 1),
        feed_row(NOON + HOUR, 2, None, city=None),
        feed_row(NOON + HOUR, None),
    ]
    # The latest load times come from a late row and a row with a null user_id; both are otherwise ignored.
    max_loaded_at = NOON + HOUR + 20 * MINUTE
    feed = [*steady_rows, *edge_case_rows, feed_row(NOON, 3, loaded_at=max_loaded_at)]
    messages = [message_row(max_loaded_at, None)]
    warehouse = warehouse_of(feed_actions=feed, message_actions=messages)
    job = IqrMonitor(warehouse, store, zone=BUSINESS_ZONE)
    with recorded_work(spark) as work:
        job.write_batch(read_log_batch(warehouse), 0)
    assert count_table_scans("feed_actions.parquet", work.plans) == 1
    assert job.progress.clocks == {
        FEED: to_epoch(max_loaded_at),
        MESSAGES: to_epoch(max_loaded_at),
    }

    job.write_batch(read_log_batch(warehouse).limit(0), 1)
    open_buckets_df = (
        Revision(store, job._OPEN.name)
        .read(job._OPEN)
        .select("group_level", "user_id", "feed_rows", "views")
    )
    assert rows_of(open_buckets_df) == [
        ("Northby", 1, 2, 2),
        ("total", 1, 2, 2),
        ("total", 2, 1, 0),
    ]
    assert_tables_equal(
        job.finish(), run_sql(streams_sql.IQR_ALERTS_BY_LEVEL, warehouse.location)
    )


def test_iqr_monitor_does_not_double_count_open_buckets_after_failed_write(
    warehouse_of, store
):
    def make_job(*times):
        logs = {
            "feed_actions": [feed_row(t, 1) for t in times],
            "message_actions": [message_row(times[-1], None)],
        }
        return IqrMonitor(warehouse_of(**logs), store, zone=BUSINESS_ZONE)

    with stopped_before_writing("iqr_alerts_open"):
        make_job(*(NOON + n * BUCKET for n in range(6))).process_available()
    alerts = make_job(NOON + 5 * BUCKET + MINUTE).run_to_end()
    assert_tables_equal(
        alerts, run_sql(streams_sql.IQR_ALERTS_BY_LEVEL, warehouse_of().location)
    )


def test_monitor_stream_collects_batch_metadata_in_one_scan(spark, warehouse_of, store):
    after_midnight = parse_utc("2024-01-30 00:10")
    warehouse_of(
        feed_actions=[feed_row(after_midnight, 1, "like")] * 2,
        message_actions=[message_row(after_midnight, None)],
    )
    # No other date is opened: the previous day has only a null-user row and a late row, the next only a null-user row.
    edge_case_rows = [
        feed_row(after_midnight - DAY, None),
        feed_row(after_midnight - DAY, 2, loaded_at=after_midnight),
        feed_row(after_midnight + DAY, None),
    ]
    warehouse = warehouse_of(feed_actions=edge_case_rows)
    job = MonitorStream(warehouse, store, [Monitor(1, TOTAL, (LIKERS,))])
    with recorded_work(spark) as work:
        job.write_batch(read_log_batch(warehouse), 0)
    # One scan collects the metadata (files, load times, dates and size); the other builds the summaries.
    assert count_table_scans("feed_actions.parquet", work.plans) == 2

    job.write_batch(read_log_batch(warehouse).limit(0), 1)
    assert job.progress.batch_id == 1
    assert job.progress.clocks == {
        FEED: to_epoch(after_midnight + DAY),
        MESSAGES: to_epoch(after_midnight),
    }
    assert list(job.progress.published) == ["2024-01-30"]
    files = store.read(f"{job.name}_files", "file string, batch_id bigint")
    assert rows_of(files) == [
        (file, 0) for file in sorted(read_log_batch(warehouse).inputFiles())
    ]
    assert rows_of(job.history.read([]).select("member").dropna()) == [("1",)]


def test_event_time_monitor_corrects_and_evaluates_with_one_scan_per_table(
    spark, warehouse_of, store
):
    def process_batch(**logs):
        job = EventTimeMonitor(warehouse_of(**logs), store)
        job.process_available()
        return job

    process_batch(feed_actions=[feed_row(NOON, 1), feed_row(NOON + HOUR, 1)])
    # In the closed bucket, user 1 is new only to the message log, and user 2 is new to the feed log.
    late_rows = [
        feed_row(NOON, 1),
        feed_row(NOON, 2),
        feed_row(NOON, 2),
        feed_row(NOON, 2, None),
        feed_row(NOON, None),
    ]
    next_day_rows = [feed_row(NOON + DAY, 1, "like"), feed_row(NOON + DAY + HOUR, 1)]
    with recorded_work(spark) as work:
        job = process_batch(
            feed_actions=late_rows + next_day_rows,
            message_actions=[message_row(NOON, 1)],
        )

    def count_scans_per_plan(table: str, scan_type: str) -> list[int]:
        """Return the number of scans of the given type in each plan that reads the table."""
        plans = [
            plan for plan in work.plans if re.search(f"Location: .*/{table}/", plan)
        ]
        return [
            plan.partition("== Initial Plan ==")[2]
            .partition("\n\n")[0]
            .count(f"Scan {scan_type}")
            for plan in plans
        ]

    assert count_scans_per_plan("event_time_visitors", "ExistingRDD") == [1]
    assert set(count_scans_per_plan("event_time_counts", "parquet")) == {1}
    assert job.late_rows().count() == len(late_rows) + 1

    def get_metric_values(bucket_time):
        rows = (
            job.result()
            .filter(f"unix_seconds(bucket_time) = {to_epoch(bucket_time)}")
            .collect()
        )
        return {
            row.metric: (row.value, row.live_value, row.day_ago_value) for row in rows
        }

    corrected = get_metric_values(NOON)
    next_day = get_metric_values(NOON + DAY)
    assert [corrected[name] for name in ("users_feed", "views", "users_msg")] == [
        (2, 1, None),
        (4, 1, None),
        (1, 0, None),
    ]
    assert [next_day[name] for name in ("users_feed", "likes", "ctr", "messages")] == [
        (1, 1, 2),
        (1, 1, 0),
        (None, None, 0),
        (0, 0, 1),
    ]
