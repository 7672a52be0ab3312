"""Tests for the event-time, formula and IQR streaming monitors across micro-batches, failures and restarts."""

import math
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyglass.functions.clock import is_on_time
from tallyglass.jobs.monitor import rebuild_log
from tallyglass.operators.monitoring.summaries import SummaryPart
from tallyglass.operators.metrics.formulas import (
    CountMetric,
    Distinct,
    FormulaError,
    FormulaMetric,
    PercentileMetric,
    Total,
)
from tallyglass.operators.metrics.rollup import ROLLUP_COUNTS, aggregate_bucket_measures
from tallyglass.operators.metrics.slices import CITY, TOTAL, Slice
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.watch_list import Monitor
from tallyglass.periods import BUCKET, DAY, HOUR, floor_to_bucket
from tallyglass.plans import streams_sql
from tallyglass.plans.metrics import LIKERS, PLATFORM
from tallyglass.plans.scenario import BUSINESS_ZONE
from tallyglass.sources.outbox import read_outbox
from tallyglass.sources.schemas import FEED
from tallyglass.streaming.event_time import EventTimeMonitor
from tallyglass.streaming.iqr_monitor import IqrMonitor
from tallyglass.streaming.monitor import MonitorStream
from tests.awkward import make_edge_case_tables
from tests.building import MINUTE, parse_utc, feed_row
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import (
    list_data_files,
    stopped_before_recording,
    stopped_before_writing,
)

LOGS = ("feed_actions", "message_actions")
NOON = parse_utc("2024-01-30 12:00")


def filter_logs(predicate) -> dict[str, list[dict]]:
    tables = make_edge_case_tables()
    return {name: list(filter(predicate, tables[name])) for name in LOGS}


def get_logs_loaded_between(
    start: str, end: str, days=range(32)
) -> dict[str, list[dict]]:
    return filter_logs(
        lambda row: parse_utc(start) <= row["loaded_at"] < parse_utc(end)
        and row["event_time"].day in days
    )


def compute_expected_metrics(rows: list[tuple[str, dict]]) -> dict:
    """Map each metric to its expected value and whether its source log has any events."""
    feed, messages = (
        [row for log_name, row in rows if log_name == name] for name in LOGS
    )
    likes, views = (
        sum(row["action"] == action for row in feed) for action in ("like", "view")
    )
    users_feed, users_msg = (
        len({row["user_id"] for row in log}) for log in (feed, messages)
    )
    feed_metrics = {
        "users_feed": users_feed,
        "likes": likes,
        "views": views,
        "ctr": likes / views if views else None,
    }
    message_metrics = {"users_msg": users_msg, "messages": len(messages)}
    return {
        name: (x, bool(log))
        for metrics, log in ((feed_metrics, feed), (message_metrics, messages))
        for name, x in metrics.items()
    }


@pytest.fixture
def plain_warehouse_of(warehouse_of):
    def write_logs(**logs):
        warehouse = warehouse_of(**logs)
        for file in Path(warehouse.location).glob("*_actions.parquet/*.parquet"):
            if "loaded_at" in (table := pq.read_table(file)).column_names:
                columns = [
                    name
                    for name in table.column_names
                    if name in ("event_time", "user_id", "action")
                ]
                pq.write_table(table.select(columns), file)
        return warehouse

    return write_logs


def test_event_time_monitor_evaluates_incrementally_and_repairs_rollup(
    plain_warehouse_of, store
):
    days = (31, 1, 14, 15, 16)
    first_batch = get_logs_loaded_between("1900-01-01", "2024-01-15 18:20", days)
    last_batch = get_logs_loaded_between("2024-01-15 18:20", "2024-01-17")
    # An event on the 17th closes the 16th before its data arrives; a null user_id does not advance the watermark.
    future_batch = {
        "feed_actions": [
            feed_row(parse_utc("2024-03-01"), None),
            feed_row(parse_utc("2024-01-17 00:10"), 1),
        ]
    }
    batches = [first_batch, future_batch, last_batch]
    lateness = 20 * MINUTE

    def make_job(logs):
        return EventTimeMonitor(
            plain_warehouse_of(**logs),
            store,
            1,
            lateness,
            BUSINESS_ZONE,
            recipient="on-call",
        )

    with stopped_before_writing("event_time_counts", skip=1):
        make_job(first_batch).process_available()
    make_job({}).process_available()
    published_files = list_data_files(store, EventTimeMonitor.name)
    make_job({"message_actions": [], **future_batch})
    with stopped_before_recording("changes", skip=1):
        make_job(last_batch).process_available()
    job = make_job({})
    result = job.run_to_end().toArrow().to_pylist()
    assert set() < published_files < list_data_files(store, job.name)

    events = [
        (batch_id, floor_to_bucket(row["event_time"]), (name, row))
        for batch_id, logs in enumerate(batches)
        for name, rows in logs.items()
        for row in rows
        if row["user_id"] is not None
    ]
    max_event_times = [
        max(
            row["event_time"]
            for event_batch, _, (_, row) in events
            if event_batch <= batch_id
        )
        for batch_id in range(len(batches))
    ]

    def get_closing_batch(bucket):
        return sum(time < bucket + BUCKET + lateness for time in max_event_times)

    def get_metrics_as_of(bucket, max_batch_id):
        return compute_expected_metrics(
            [
                event
                for batch_id, event_bucket, event in events
                if event_bucket == bucket and batch_id <= max_batch_id
            ]
        )

    assert len(result) == 6 * 96 * len(
        {BUSINESS_ZONE.date_of(bucket) for _, bucket, _ in events}
    )
    for row in result:
        bucket, batch_id = row["bucket_time"], get_closing_batch(row["bucket_time"])
        snapshots = (
            get_metrics_as_of(bucket, math.inf),
            get_metrics_as_of(bucket, batch_id),
            get_metrics_as_of(bucket - DAY, batch_id),
        )
        (value, _), (live_value, _), (baseline, had_events) = (
            snapshot[row["metric"]] for snapshot in snapshots
        )
        baseline = baseline if had_events else None
        is_alert = None not in (live_value, baseline) and min(live_value, baseline) < (
            0.9 - 1e-9
        ) * max(live_value, baseline)
        assert list(row.values()) == [
            bucket,
            (bucket + 3 * HOUR).date(),
            row["metric"],
            value,
            live_value,
            baseline,
            is_alert,
        ]

    expected_late = [
        (row["event_time"], row["user_id"])
        for batch_id, bucket, (_, row) in events
        if batch_id > get_closing_batch(bucket)
    ]
    actual_late = job.late_rows().dropna(subset="user_id").toArrow().to_pylist()
    assert expected_late and Counter(expected_late) == Counter(
        (row["event_time"], row["user_id"]) for row in actual_late
    )
    batch_rollup = aggregate_bucket_measures(plain_warehouse_of().activity())
    assert_tables_equal(
        *(
            rollup.select("bucket_time", *ROLLUP_COUNTS)
            for rollup in (job.rollup(), batch_rollup)
        )
    )

    messages = read_outbox(store).toArrow().to_pylist()
    assert len(messages) == sum(row["is_alert"] for row in result)
    assert all(
        f"{row['bucket_time'] + 3 * HOUR:%F %R} UTC+03:00" in row["message"]
        for row in messages
    )
    files_before = list_data_files(store)
    job.repair()
    assert list_data_files(store) == files_before
    with pytest.raises(ValueError, match="counts its days in UTC.03:00"):
        EventTimeMonitor(plain_warehouse_of(), store).finish()


def test_watermark_closes_bucket_at_exact_boundary_and_evicts_user_state(
    spark, plain_warehouse_of, store
):
    def process_batch(*rows):
        job = EventTimeMonitor(plain_warehouse_of(feed_actions=list(rows)), store)
        job.process_available()
        state = spark.read.format("statestore").load(
            store.path("event_time_open_checkpoint"), operatorId=1
        )
        return rows_of(job.rollup().select("views")), {
            row.key.user_id for row in state.collect()
        } - {None}

    assert process_batch(
        feed_row(NOON, 1), feed_row(NOON + 30 * MINUTE - timedelta.resolution, 2)
    ) == ([], {1, 2})
    assert process_batch(feed_row(NOON, 3), feed_row(NOON + 30 * MINUTE, 4)) == (
        [(2,)],
        {2, 4},
    )


def test_restart_backfills_baselines_for_changed_formulas(warehouse_of, store):
    logs = filter_logs(lambda row: row["event_time"].day in (22, 23, 29, 30))
    cutoff = parse_utc("2024-01-30 17:00")
    on_time = {
        name: [row | {"loaded_at": row["event_time"]} for row in rows]
        for name, rows in logs.items()
    }
    # Both batches have a row with the same load time, so only the source file shows which was already processed.
    first_batch, second_batch = (
        {
            name: [
                feed_row(cutoff, 7),
                *(
                    row
                    for row in on_time[name]
                    if (row["loaded_at"] < cutoff) == before_cutoff
                ),
            ]
            for name in LOGS
        }
        for before_cutoff in (True, False)
    )
    actions = CountMetric("actions", Total("action = 'like'"))
    initial_log = (
        MonitorStream(
            warehouse_of(**first_batch),
            store,
            [Monitor(1, PLATFORM, (actions, LIKERS))],
        )
        .catch_up()
        .toArrow()
    )

    metrics = (
        LIKERS,
        "mpu",
        replace(actions, numerator=Total("action IS NOT NULL")),
        CountMetric("places", Distinct("struct(os, city)")),
        PercentileMetric("late_second", "unix_seconds(event_time) % 900", 0.9),
        FormulaMetric("top_post", "max(post_id)", is_ratio=True),
    )
    warehouse = warehouse_of(**second_batch)
    monitors = [Monitor(1, PLATFORM, metrics), Monitor(2, TOTAL, metrics)]
    restart_job = partial(
        MonitorStream, warehouse, store, monitors, cooldown=timedelta(0)
    )
    with stopped_before_recording("numbers"):
        restart_job().process_available()
    log = restart_job().run_to_end()

    is_new = log.bucket_time >= cutoff - BUCKET
    assert_tables_equal(log.filter(~is_new), initial_log)
    batch_log = rebuild_log(warehouse, store, monitors, cooldown=timedelta(0))
    assert_tables_equal(
        log.filter(is_new).drop("closed_early"),
        batch_log.filter(batch_log.bucket_time >= cutoff - BUCKET),
    )
    assert read_outbox(store).count() == log.filter("is_alert = 1").count()

    job = restart_job()
    unchanged_part_id = job.history.numbers[
        SummaryPart(FEED, LIKERS.numerator, PLATFORM)
    ]
    origins = (
        store.read(f"{job.name}_summaries", "part int, origin string")
        .distinct()
        .collect()
    )
    assert {row.origin for row in origins if row.part == unchanged_part_id} == {
        "batch-0",
        "batch-1",
    }


@pytest.mark.parametrize(
    ("job", "error"),
    [
        (
            partial(
                MonitorStream,
                monitors=[Monitor(1, TOTAL, (CountMetric("x", Distinct("nothing")),))],
            ),
            FormulaError,
        ),
        (
            partial(
                MonitorStream,
                monitors=[Monitor(1, Slice("group", "exp_group", ("1",)), ("mpu",))],
            ),
            FormulaError,
        ),
        (partial(IqrMonitor, slices=[Slice("carrier", "carrier")]), FormulaError),
        (partial(IqrMonitor, metrics=["shares"]), ValueError),
        (partial(EventTimeMonitor, lateness=-MINUTE), ValueError),
    ],
)
def test_invalid_stream_config_raises_before_any_write(awkward, store, job, error):
    with pytest.raises(error):
        job(awkward, store)
    assert not store.exists("")


def test_iqr_monitor_recovers_per_city_state_across_restarts(warehouse_of, store):
    def make_job(start, end):
        return IqrMonitor(
            warehouse_of(**get_logs_loaded_between(start, end, (15, 16, 21))),
            store,
            zone=BUSINESS_ZONE,
        )

    steady_rows = [
        feed_row(parse_utc("2024-01-15 16:00") + n * BUCKET, 1, city="Steadfast")
        for n in range(9)
    ]
    heartbeat = [feed_row(parse_utc("2024-01-15 18:35"), None)]
    warehouse = warehouse_of(
        feed_actions=steady_rows + heartbeat, message_actions=heartbeat
    )
    make_job("2024-01-01", "2024-01-15 18:40").process_available()
    # Fail after alerts are sent for series with input rows, but before they are sent for series that time out.
    with stopped_before_writing("iqr_monitor_alert", skip=1):
        make_job("2024-01-15 18:40", "2024-01-16 17:40").process_available()
    alerts = make_job("2024-01-16 17:40", "2025-01-01").run_to_end()
    assert_tables_equal(
        alerts, run_sql(streams_sql.IQR_ALERTS_BY_LEVEL, warehouse.location)
    )

    outbox_rows = read_outbox(store).toArrow().to_pylist()
    messages = {
        (row["bucket_time"], *row["subject"]): row["message"] for row in outbox_rows
    }
    assert len(messages) == len(outbox_rows) == alerts.count()
    idle_city_message = messages[
        parse_utc("2024-01-15 18:15"), "city", "Steadfast", "views"
    ]
    assert (
        "Level: city/Steadfast\nTime: 2024-01-15 21:15 UTC+03:00\nCurrent value: 0.0"
        in idle_city_message
    )
    with pytest.raises(ValueError, match="store of their own"):
        IqrMonitor(warehouse, store, metrics=["views"], zone=BUSINESS_ZONE)


def test_idle_series_alerts_on_timeout_and_its_state_is_evicted(
    spark, warehouse_of, store
):
    detector = IqrDetector(distance=1, window=3)

    def process_batch(city, buckets):
        warehouse = warehouse_of(
            feed_actions=[feed_row(NOON + n * BUCKET, 1, city=city) for n in buckets]
        )
        job = IqrMonitor(warehouse, store, ["views"], [CITY], detector)
        job.process_available()
        state = (
            spark.read.format("statestore")
            .load(store.path(f"{job.name}_series_checkpoint"))
            .collect()
        )
        return (
            warehouse,
            job,
            {
                row.key.group_level: np.frombuffer(row.value.groupState.ring).tolist()
                for row in state
            },
        )

    assert process_batch("Northby", range(12))[2] == {"Northby": [1] * 4}
    assert process_batch("Eastwick", [13])[2] == {"Northby": [1] * 4}
    warehouse, job, ring_buffers = process_batch("Eastwick", [14, 14, 17, 19])
    assert ring_buffers == {"Eastwick": [2, 0, 0, 1]}
    idle_alert_times = (
        job.result()
        .filter("group_level = 'Northby' AND value = 0")
        .toArrow()["bucket_time"]
    )
    assert sorted(idle_alert_times.to_pylist()) == [
        NOON + 12 * BUCKET,
        NOON + 13 * BUCKET,
    ]

    batch_alerts = detector.alerts_by(
        warehouse.feed_activity().filter(is_on_time()), "city", ["views"]
    )
    columns = "metric", "bucket_time", "double(value)", "lower_bound", "upper_bound"
    assert_tables_equal(
        job.finish().selectExpr("group_level AS city", *columns),
        batch_alerts.selectExpr("city", *columns),
    )
