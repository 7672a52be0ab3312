"""Test that streams match the full batch result across many micro-batches and a mid-batch failure."""

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader

from tallyglass.periods import ALL_TIME, DAY, HOUR, Period
from tallyglass.plans import experiments_sql, streams_sql
from tallyglass.session import run_concurrently
from tallyglass.sources.activity import union_logs
from tallyglass.sources.outbox import read_outbox
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming import running, verdicts
from tallyglass.streaming.monitor import MonitorStream
from tests.awkward import make_edge_case_tables
from tests.building import MINUTE, parse_utc, feed_row, message_row
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import (
    list_data_files,
    stopped_before_recording,
    stopped_before_writing,
)

# Batch boundaries as fractions of each log. They differ so that each log is sometimes ahead of the other.
BATCH_SPLIT_FRACTIONS = {
    "feed_actions": (0, 0.55, 0.6, 0.97, 1),
    "message_actions": (0, 0.3, 0.8, 0.9, 1),
}
NOON = parse_utc("2024-01-30 12:00")
FAIL_BEFORE_PROGRESS_WRITE = partial(stopped_before_recording, "batch_id")
FAIL_BEFORE_OUTBOX_WRITE = partial(stopped_before_writing, "alert")

SQL_BY_RUNNING_STREAM = {
    running.RollupStream: streams_sql.RUNNING_ROLLUP,
    running.BaselineStream: streams_sql.SLIDING_BASELINES,
    running.OverlapStream: streams_sql.MATCHED_USERS,
    running.ExperimentStream: experiments_sql.WELCH_ON_CTR,
}


def deliveries(in_load_order: bool) -> list[dict[str, list[dict]]]:
    tables = make_edge_case_tables()
    batches_by_log = {}
    for name, fractions in BATCH_SPLIT_FRACTIONS.items():
        rows = (
            sorted(tables[name], key=lambda row: row["loaded_at"])
            if in_load_order
            else tables[name]
        )
        batches_by_log[name] = [
            rows[int(start * len(rows)) : int(end * len(rows))]
            for start, end in pairwise(fractions)
        ]
    first_batch, *later_batches = (
        dict(zip(batches_by_log, logs, strict=True))
        for logs in zip(*batches_by_log.values(), strict=True)
    )
    return [tables | first_batch, *later_batches]


def assert_matches_sql(result_df, statement, warehouse):
    expected = run_sql(statement, warehouse.location)
    assert_tables_equal(result_df.select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("job", "statement"),
    SQL_BY_RUNNING_STREAM.items(),
    ids=[job.name for job in SQL_BY_RUNNING_STREAM],
)
def test_running_aggregates_handle_out_of_order_rows_and_resume_after_failure(
    warehouse_of, store, job, statement
):
    *initial_batches, last_batch = deliveries(in_load_order=False)
    for batch in initial_batches:
        warehouse = warehouse_of(**batch)
    with stopped_before_writing(job.name, skip=1):
        job(warehouse, store, files_per_batch=1).catch_up()
    warehouse_of(**last_batch)
    assert_matches_sql(
        job(warehouse, store, files_per_batch=1).catch_up(), statement, warehouse
    )


@pytest.mark.parametrize(
    ("job", "stopped", "statement"),
    [
        pytest.param(
            verdicts.ClosedBucketStream,
            FAIL_BEFORE_PROGRESS_WRITE,
            streams_sql.CLOSED_BUCKETS,
            id="counts",
        ),
        pytest.param(
            verdicts.IqrStream,
            FAIL_BEFORE_PROGRESS_WRITE,
            streams_sql.IQR_EVALUATIONS_AT_CLOSE,
            id="iqr",
        ),
        pytest.param(
            verdicts.DayAgoStream,
            FAIL_BEFORE_OUTBOX_WRITE,
            streams_sql.DAY_AGO_EVALUATIONS_AT_CLOSE,
            id="day_ago",
        ),
        pytest.param(
            MonitorStream,
            FAIL_BEFORE_OUTBOX_WRITE,
            streams_sql.EVALUATIONS_AT_CLOSE,
            id="monitor",
        ),
    ],
)
def test_streams_publish_closed_buckets_exactly_once_and_resume_after_failure(
    warehouse_of, store, job, stopped, statement
):
    *initial_batches, last_batch = deliveries(in_load_order=True)
    for batch in initial_batches:
        warehouse = warehouse_of(**batch)
    with stopped(skip=1):
        job(warehouse, store, files_per_batch=1).catch_up()
    published_files = list_data_files(store, job.name)

    warehouse_of(**last_batch)
    result_df = job(warehouse, store, files_per_batch=1).run_to_end()
    assert_matches_sql(result_df, statement, warehouse)
    assert set() < published_files < list_data_files(store, job.name)
    if "is_alert" in result_df.columns:
        alert_times = rows_of(result_df.filter("is_alert = 1").select("bucket_time"))
        assert alert_times and alert_times == rows_of(
            read_outbox(store).select("bucket_time")
        )


@pytest.mark.parametrize(
    "job", [verdicts.IqrStream, verdicts.DayAgoStream, MonitorStream]
)
def test_evaluations_and_messages_are_independent_of_batch_boundaries(
    spark, larger_dir, job
):
    warehouse = Warehouse(spark, larger_dir)
    rng = random.Random(job.name)
    events_df = union_logs({name: warehouse.log(name) for name in job.log_names})

    def run_batches(*split_times):
        """Process each batch with a new job instance to simulate a restart."""
        store = Store.scratch(spark)
        for batch_id, bounds in enumerate(
            pairwise([ALL_TIME.start, *sorted(split_times), ALL_TIME.end])
        ):
            job(warehouse, store).write_batch(
                events_df.filter(Period(*bounds).contains("loaded_at")), batch_id
            )
        return job(warehouse, store).finish().toArrow(), read_outbox(store).toArrow()

    # At this point load time has jumped past midnight after a stall, but no event for the new date has arrived.
    after_stall = parse_utc("2024-01-28 02:01:38")
    random_splits = [
        parse_utc("2024-01-01") + timedelta(seconds=rng.randrange(30 * 86400))
        for _ in range(2)
    ]
    single_batch_result, *multi_batch_results = run_concurrently(
        spark,
        run_batches,
        partial(run_batches, after_stall),
        partial(run_batches, *random_splits),
    )
    for tables in multi_batch_results:
        for table, expected in zip(tables, single_batch_result, strict=True):
            assert_tables_equal(table, expected)


def test_out_of_order_date_is_published_with_all_buckets(warehouse_of, store):
    for days_ago in (3, 0, 1):
        warehouse = warehouse_of(feed_actions=[feed_row(NOON - days_ago * DAY, 1)])
    result_df = verdicts.DayAgoStream(warehouse, store, files_per_batch=1).run_to_end()
    assert (
        result_df.count()
        == result_df.select("bucket_time").distinct().count()
        == 3 * 96
    )


def test_bucket_closes_on_load_time_only_and_late_rows_are_retained(
    warehouse_of, store
):
    def ingest(*rows):
        job = verdicts.ClosedBucketStream(warehouse_of(feed_actions=list(rows)), store)
        return job, [
            row.views for row in job.catch_up().filter("slice = 'total'").collect()
        ]

    future_dated_row = feed_row(parse_utc("2030-01-01"), 9, loaded_at=NOON)
    assert (
        ingest(
            feed_row(NOON, 1),
            future_dated_row,
            feed_row(NOON, 2, loaded_at=NOON + 29 * MINUTE),
        )[1]
        == []
    )
    assert ingest(feed_row(NOON, 3, loaded_at=NOON + 30 * MINUTE))[1] == [2]
    job, published_views = ingest(feed_row(NOON, 4))
    assert published_views == [2]
    assert sorted(row.user_id for row in job.late_rows().collect()) == [3, 4]
    assert job.run_to_end().filter("slice = 'total'").count() == 2


@pytest.mark.parametrize(("max_wait", "n_buckets"), [(None, 3), (HOUR, 39)])
def test_idle_source_delays_evaluations_by_at_most_max_wait(
    warehouse_of, store, max_wait, n_buckets
):
    warehouse = warehouse_of(
        feed_actions=[feed_row(NOON, 1)],
        message_actions=[message_row(parse_utc("2024-01-30 02:00"), 1)],
    )
    log_df = MonitorStream.with_routing(warehouse, store, max_wait=max_wait).catch_up()
    assert log_df.count() == 15 * n_buckets
    assert log_df.filter("NOT closed_early").count() == 15 * 3


def test_no_data_loss_across_twenty_batches_with_very_late_rows(spark, warehouse_of):
    """Every batch contains rows from both the first and last hours of the log, three weeks apart."""
    tables = make_edge_case_tables()
    dates = {"2024-01-08", "2024-01-29", "2024-01-30"}
    logs = {
        name: [row for row in tables[name] if str(row["event_time"].date()) in dates]
        for name in BATCH_SPLIT_FRACTIONS
    }
    for batch_id in range(20):
        warehouse_of(**{name: rows[batch_id::20] for name, rows in logs.items()})
    warehouse = warehouse_of(experiments=tables["experiments"])
    jobs = [
        job(warehouse, Store.scratch(spark), files_per_batch=1)
        for job in SQL_BY_RUNNING_STREAM
    ]
    for job, result_df in zip(
        jobs, run_concurrently(spark, *[job.catch_up for job in jobs]), strict=True
    ):
        assert job.revision().note("batch_id") == 19
        assert_matches_sql(result_df, SQL_BY_RUNNING_STREAM[type(job)], warehouse)
        assert not job.store.exists(f"{job.name}_checkpoint/state")


@pytest.mark.parametrize("job", SQL_BY_RUNNING_STREAM, ids=lambda job: job.name)
def test_batch_reads_and_rewrites_only_affected_date_partition(
    warehouse_of, store, monkeypatch, job
):
    def ingest(user_id, *times, **tables):
        feed, messages = (
            [make_row(event_time, user_id) for event_time in times]
            for make_row in (feed_row, message_row)
        )
        stream = job(
            warehouse_of(feed_actions=feed, message_actions=messages, **tables), store
        )
        stream.start(availableNow=True).awaitTermination()

    times = [NOON - 20 * DAY, NOON - DAY, NOON]
    groups = {"control_group": 1, "treatment_group": 2}
    registry = [
        {
            "experiment_id": t.day,
            "first_date": t.date(),
            "last_date": t.date(),
            **groups,
        }
        for t in times
    ]
    ingest(1, *times, experiments=registry)

    files_before = list_data_files(store)
    read_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths) or read_parquet(reader, *paths),
    )
    ingest(2, times[0])
    store_read_paths = [Path(path) for path in read_paths if store.location in path]
    for paths in (store_read_paths, list_data_files(store) ^ files_before):
        assert paths and all("2024-01-10" in str(path) for path in paths)


@pytest.mark.parametrize(
    "job", [running.OverlapStream, running.ExperimentStream], ids=lambda job: job.name
)
def test_user_upsert_reads_only_affected_shard(warehouse_of, store, monkeypatch, job):
    feed = [
        feed_row(NOON, n % 60, "view" if n % 7 else "like", exp_group=1 + n % 2)
        for n in range(200)
    ]
    groups = {"experiment_id": 1, "control_group": 1, "treatment_group": 2}
    registry = [{**groups, "first_date": NOON.date(), "last_date": NOON.date()}]
    job(
        warehouse_of(feed_actions=feed, message_actions=feed, experiments=registry),
        store,
        user_buckets=5,
    ).catch_up()
    assert len(list(Path(store.location).glob("*/shard=*"))) == 5

    read_paths = []
    read_parquet = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths) or read_parquet(reader, *paths),
    )
    warehouse = warehouse_of(feed_actions=[feed_row(NOON - HOUR, 4, "like")])
    assert_matches_sql(
        job(warehouse, store, user_buckets=64).catch_up(),
        SQL_BY_RUNNING_STREAM[job],
        warehouse,
    )
    assert len({Path(path).parent for path in read_paths if "shard=" in path}) == 1


def test_running_stream_picks_up_new_files(warehouse_of, store):
    job = running.OverlapStream(warehouse_of(feed_actions=[feed_row(NOON, 1)]), store)
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert job.result().count() == 0
        warehouse_of(message_actions=[message_row(NOON, 1)])
        # The first call can return early if a trigger listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert job.result().count() == 1
    finally:
        query.stop()
