"""Tests for concurrent runs that write to the same store and share no other state."""

import random
from functools import partial

import pytest

from tallyglass.jobs import monitor
from tallyglass.operators.monitoring.monitors import to_log_rows
from tallyglass.periods import BUCKET, DAY
from tallyglass.plans.scenario import AS_OF
from tallyglass.session import create_local_df, run_concurrently
from tallyglass.sources import filesystem
from tallyglass.sources.schemas import ALERTS_LOG
from tallyglass.sources.store import Store, Transaction
from tests.building import parse_utc, make_alert_log_row
from tests.comparing import rows_of
from tests.stopping import snapshot_store, stopped_before_writing, read_stored_rows
from tests.test_monitoring import make_traffic_drop_events

NOON = parse_utc("2024-01-30 12:00")


@pytest.fixture
def prepare(spark, warehouse_of, store):
    """Return a factory for uncommitted log transactions, given a writer name and {days before NOON: is_alert}."""
    warehouse = warehouse_of()

    def prepare_transaction(writer_name, alert_flags):
        rows = [
            make_alert_log_row(NOON - days * DAY, is_alert)
            for days, is_alert in alert_flags.items()
        ]
        log_df = create_local_df(
            spark,
            [[row[column] for column in ALERTS_LOG.columns] for row in rows],
            ALERTS_LOG.ddl,
        )
        return monitor.prepare_log_transaction(
            warehouse, Store(spark, store.location), log_df, writer_name
        )

    return prepare_transaction


def get_audit_records(store):
    """Return the writer, alert flag and message count of each stored log row, newest first."""
    audit_df = monitor.log_with_message_counts(store).select(
        "bucket_time", "written_by", "is_alert", "n_messages"
    )
    return [row[1:] for row in rows_of(audit_df)][::-1]


def test_conflicting_commit_writes_and_sends_only_new_rows(prepare, store):
    first = prepare("a", {0: 1, 1: 1, 2: 0})
    second = prepare("b", {1: 1, 2: 1, 3: 1})
    assert get_audit_records(store) == []
    first.commit()
    second.commit()
    assert get_audit_records(store) == [
        ("a", 1, 1),
        ("a", 1, 1),
        ("a", 0, 0),
        ("b", 1, 1),
    ]
    assert (
        len(read_stored_rows(store, "alert_log")),
        len(read_stored_rows(store, "outbox")),
    ) == (4, 3)


def test_failed_run_exposes_no_partial_writes_and_does_not_block_others(prepare, store):
    with stopped_before_writing(monitor.ALERT_TOPIC):
        prepare("early", {0: 1, 1: 1})

    original_move, move_calls = filesystem.move, []

    def failing_move(spark, source, target):
        move_calls.append(source)
        if len(move_calls) > 2:
            raise OSError("stopped by the test")
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(filesystem, "move", failing_move)
        prepare("late", {0: 1, 1: 1}).commit()
    assert get_audit_records(store) == [] and (
        store.exists("alert_log") or store.exists("outbox")
    )

    prepare("next", {1: 1, 2: 1}).commit()
    assert get_audit_records(store) == [("late", 1, 1), ("late", 1, 1), ("next", 1, 1)]


def test_concurrent_writers_insert_each_key_once_without_lost_metadata_updates(
    spark, store
):
    def prepare_transaction(writer_id):
        df = create_local_df(
            spark,
            [(NOON + n * BUCKET,) for n in range(writer_id, writer_id + 3)],
            "bucket_time timestamp",
        )
        return Transaction(
            Store(spark, store.location),
            lambda txn_store: txn_store.append_new(
                "table", df, ["bucket_time"], [NOON.date()]
            ),
            lambda metadata: {"n_writers": metadata.get("n_writers", 0) + 1},
        )

    transactions = run_concurrently(
        spark, *[partial(prepare_transaction, writer_id) for writer_id in range(6)]
    )
    run_concurrently(spark, *[txn.commit for txn in transactions])
    assert sorted(row["bucket_time"] for row in read_stored_rows(store, "table")) == [
        NOON + n * BUCKET for n in range(8)
    ]
    assert store.notes() == {"n_writers": 6} and store.commits.latest() == 6


def test_writes_to_disjoint_partitions_do_not_retry_and_snapshots_are_isolated(
    spark, store
):
    attempts = []

    def append_row(bucket_time, txn_store):
        attempts.append(bucket_time)
        txn_store.append_new(
            "table",
            create_local_df(spark, [(bucket_time,)], "bucket_time timestamp"),
            ["bucket_time"],
        )

    first, second = (
        Transaction(store, partial(append_row, bucket_time))
        for bucket_time in (NOON, NOON - DAY)
    )
    first.commit()
    snapshot = store.committed()
    second.commit()
    assert len(attempts) == 2
    assert [
        view.read("table", "bucket_time timestamp").count()
        for view in (snapshot, store.committed())
    ] == [1, 2]


def test_transaction_retries_on_read_write_partition_conflict(spark, store):
    def append_if_other_partition_empty(write_time, read_time, txn_store):
        is_empty = txn_store.read_partitions(
            "table", "bucket_time timestamp", "event_date", [read_time.date()]
        ).isEmpty()
        if is_empty:
            txn_store.append_new(
                "table",
                create_local_df(spark, [(write_time,)], "bucket_time timestamp"),
                ["bucket_time"],
            )
        return is_empty

    transactions = [
        Transaction(store, partial(append_if_other_partition_empty, *times))
        for times in ((NOON, NOON - DAY), (NOON - DAY, NOON))
    ]
    assert [txn.commit() for txn in transactions] == [True, False]
    assert [row["bucket_time"] for row in read_stored_rows(store, "table")] == [NOON]


@pytest.mark.parametrize("cooldown", [0, 1, 12])
def test_cooldown_around_logged_alerts_matches_sequential_reference(spark, cooldown):
    rng = random.Random(cooldown)
    anomalous_buckets = sorted(rng.sample(range(1500), 500))
    logged_flags = {
        n: int(rng.random() < 0.2) for n in rng.sample(range(-20, 1520), 150)
    }

    def make_log_df(alert_flags):
        rows = [
            make_alert_log_row(NOON + n * BUCKET, is_alert)
            for n, is_alert in alert_flags.items()
        ]
        return create_local_df(
            spark,
            [[row[column] for column in ALERTS_LOG.columns] for row in rows],
            ALERTS_LOG.ddl,
        )

    expected_alerts = []
    existing_alerts = [n for n, is_alert in logged_flags.items() if is_alert]
    for n in anomalous_buckets:
        if logged_flags.get(n, 1) and not any(
            0 < abs(n - other) < cooldown
            for other in (*existing_alerts, *expected_alerts)
        ):
            expected_alerts.append(n)
    evaluations = make_log_df(dict.fromkeys(anomalous_buckets, 0)).selectExpr(
        "*", "true AS stray"
    )
    alerts = to_log_rows(
        evaluations, make_log_df(logged_flags), cooldown * BUCKET
    ).filter("is_alert = 1")
    assert sorted(alerts.toArrow()["bucket_time"].to_pylist()) == [
        NOON + n * BUCKET for n in expected_alerts
    ]


def test_concurrent_monitor_runs_match_single_run(spark, warehouse_of, store):
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events(), alerts_log=[make_alert_log_row(NOON)]
    )
    single_run_store = Store.scratch(spark)
    stores = [single_run_store, store, Store(spark, store.location)]
    run_concurrently(
        spark,
        *[
            partial(monitor.run_monitor, warehouse, target_store, AS_OF)
            for target_store in stores
        ]
    )
    assert (
        snapshot_store(store) == snapshot_store(single_run_store)
        and len(read_stored_rows(store, "outbox")) == 2
    )
    assert store.notes()["owed"] == {}
