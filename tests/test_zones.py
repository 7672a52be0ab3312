from datetime import date

import pytest

from tallyglass.jobs import monitor
from tallyglass.jobs.business_days import report_business_days
from tallyglass.periods import HOUR
from tallyglass.zones import Zone
from tests.building import parse_utc, feed_row
from tests.comparing import rows_of
from tests.stopping import snapshot_store, read_stored_rows

UTC_PLUS_3 = Zone.named("UTC+03:00")


@pytest.mark.parametrize(
    "name", ["Atlantis/Capital", "", "Europe", "+03:07", "UTC+25:00"]
)
def test_rejects_unknown_time_zones(name):
    with pytest.raises(ValueError, match="unknown time zone"):
        Zone.named(name)


@pytest.mark.parametrize(("time", "n_rows"), [("00:35", 15), ("21:35", 0)])
def test_monitor_skips_quiet_hour_after_local_midnight(
    warehouse_of, store, time, n_rows
):
    latest_event_time = parse_utc(f"2024-01-30 {time}")
    warehouse = warehouse_of(feed_actions=[feed_row(latest_event_time, 1)])
    assert (
        monitor.run_monitor(
            warehouse, store, latest_event_time + HOUR / 60, zone=UTC_PLUS_3
        ).count()
        == n_rows
    )


def test_dst_start_day_has_23_hours(warehouse_of, store):
    warehouse = warehouse_of(
        feed_actions=[
            feed_row(parse_utc("2024-03-30 23:00"), 1),
            feed_row(parse_utc("2024-03-31 21:59"), 2),
        ]
    )
    daily_df = report_business_days(warehouse, store, Zone.named("Europe/Berlin"))
    assert rows_of(daily_df.filter("metric = 'views'")) == [
        (date(2024, 3, 31), "views", 2, 0, None)
    ]
    assert len(read_stored_rows(store, "rebuilt_alert_log")) == 7 * 22 * 4

    first_snapshot = snapshot_store(store)
    report_business_days(warehouse, store, Zone.named("Europe/Berlin"))
    assert snapshot_store(store) == first_snapshot
