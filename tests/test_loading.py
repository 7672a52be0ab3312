from datetime import date
from functools import partial

import pytest

from tallyglass.jobs import rollups, upserts
from tallyglass.operators.metrics.rollup import activity_rollup
from tallyglass.periods import HOUR
from tallyglass.plans import loading_sql
from tallyglass.plans.scenario import DAILY_LOADS_FROM, TEST_WEEK
from tallyglass.sources.warehouse import Warehouse
from tests.building import parse_utc, feed_row, write_tables
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import (
    list_data_files,
    stopped_before_recording,
    stopped_while_writing,
    read_stored_rows,
)


def make_experiment_row(experiment_id: int, last_date: date) -> dict:
    groups = {"control_group": 1, "treatment_group": 2}
    return {
        "experiment_id": experiment_id,
        "first_date": date(2024, 1, 1),
        "last_date": last_date,
        **groups,
    }


@pytest.mark.parametrize(
    "stopped",
    [
        partial(stopped_while_writing, "daily_report", 1),
        partial(stopped_before_recording, "last_load", 2),
    ],
    ids=["inside_a_write", "before_the_commit"],
)
def test_daily_report_stays_readable_and_recovers_after_failure(
    warehouse_of, store, stopped
):
    rows = [
        feed_row(
            parse_utc(f"2024-01-{event_day}"),
            user,
            loaded_at=parse_utc(f"2024-01-{load_day}"),
        )
        for event_day, user, load_day in [
            (26, 1, 26),
            (27, 1, 27),
            (27, 1, 28),
            (27, 2, 29),
            (29, 3, 29),
        ]
    ]
    warehouse = warehouse_of(feed_actions=rows)
    with stopped():
        upserts.update_daily_report(warehouse, store, DAILY_LOADS_FROM)
    assert rows_of(upserts.read_daily_report(store).select("dau", "views")) == [
        (1, 1),
        (1, 1),
    ]
    files_before = list_data_files(store, "daily_report/event_date=2024-01-26")

    report = upserts.update_daily_report(warehouse, store, DAILY_LOADS_FROM)
    actual = [
        row[1:]
        for row in rows_of(report.select("event_date", "dau", "views", "outcome"))
    ]
    assert actual == [(1, 1, "unchanged"), (2, 3, "updated"), (1, 1, "inserted")]
    assert list_data_files(store, "daily_report/event_date=2024-01-26") == files_before


def test_experiment_units_upsert_is_idempotent(awkward, store):
    with stopped_before_recording("last_load", skip=3):
        upserts.update_experiment_units(awkward, store)
    expected = run_sql(loading_sql.EXPERIMENT_UNITS, awkward.location)
    assert_tables_equal(upserts.update_experiment_units(awkward, store), expected)


def test_new_and_edited_experiments_are_backfilled(spark, tmp_path, store):
    rows = [feed_row(parse_utc("2024-01-02"), 1), feed_row(parse_utc("2024-01-09"), 1)]

    def upsert_and_get_views(dir_name, last_days):
        registry = [
            make_experiment_row(experiment_id, date(2024, 1, day))
            for experiment_id, day in last_days.items()
        ]
        warehouse = Warehouse(
            spark,
            write_tables(tmp_path / dir_name, feed_actions=rows, experiments=registry),
        )
        units = upserts.update_experiment_units(warehouse, store)
        return {row.experiment_id: row.views for row in units.collect()}

    assert upsert_and_get_views("before", {1: 31, 2: 31, 3: 31, 4: 5}) == {
        1: 2,
        2: 2,
        3: 2,
        4: 1,
    }
    assert upsert_and_get_views("after", {1: 31, 2: 5, 3: 1, 4: 31, 5: 31}) == {
        1: 2,
        2: 1,
        4: 2,
        5: 2,
    }


def test_rollup_repair_matches_full_rebuild_and_is_idempotent(awkward, store):
    schema = rollups.write_live_rollup(awkward, store).schema
    assert (
        rollups.repair_rollup(
            awkward, store, loaded_since=parse_utc("2025-01-01")
        ).count()
        == 0
    )
    assert rollups.repair_rollup(awkward, store).count() > 0
    assert_tables_equal(
        store.read("activity_rollup", schema), activity_rollup(awkward.activity())
    )

    repaired_files = list_data_files(store)
    assert rollups.repair_rollup(awkward, store).count() == 0
    assert list_data_files(store) == repaired_files


def test_incremental_repair_corrects_only_dates_with_newly_loaded_rows(
    warehouse_of, store
):
    earlier = parse_utc("2024-01-10 12:00")
    later = parse_utc("2024-01-20 12:00")
    rows = [
        feed_row(event_time, user, loaded_at=event_time + user * HOUR)
        for event_time in (earlier, later)
        for user in (0, 5)
    ]
    warehouse = warehouse_of(feed_actions=rows)
    rollups.write_live_rollup(warehouse, store)
    corrections = rows_of(rollups.repair_rollup(warehouse, store, loaded_since=later))
    assert corrections == [
        (later.replace(tzinfo=None), metric, 1, 2) for metric in ("users_feed", "views")
    ]
    views = {
        row["bucket_time"]: row["views"]
        for row in read_stored_rows(store, "activity_rollup")
        if row["views"]
    }
    assert views == {earlier: 1, later: 2}


def test_updating_sketches_for_a_period_preserves_other_dates(awkward, store):
    rollups.update_audience_sketches(awkward, store)
    expected = rollups.read_rolling_audience(store).toArrow()
    rollups.update_audience_sketches(awkward, store, TEST_WEEK)
    assert_tables_equal(rollups.read_rolling_audience(store), expected)
