"""Test queries on small inputs against hand-calculated results."""

import math
from datetime import date, datetime, timedelta

from pytest import approx

from tallyglass.jobs.monitor import rebuild_log
from tallyglass.operators.metrics.slices import TOTAL
from tallyglass.operators.monitoring.watch_list import Monitor
from tallyglass.periods import BUCKET, DAY, HOUR, WEEK
from tallyglass.plans import alerts, detectors, experiments, reports
from tests.building import parse_utc, feed_row, make_alert_log_row, message_row
from tests.comparing import rows_of

NOON = parse_utc("2024-01-30 12:00")
EXPERIMENT_REGISTRY = [
    {
        "experiment_id": 1,
        "control_group": 1,
        "treatment_group": 2,
        "first_date": date(2024, 1, 15),
        "last_date": date(2024, 1, 21),
    }
]


def make_user_feed_rows(
    day: int, user: int, group: int, likes: int, views: int
) -> list[dict]:
    ts = parse_utc(f"2024-01-{day:02} 12:00")
    return [
        feed_row(ts, user, action, exp_group=group)
        for action in ["like"] * likes + ["view"] * views
    ]


def test_detectors_agree_only_on_third_spike(spark, warehouse_of):
    """Every spike falls outside its recent range. The empty buckets adjacent to the third share its baselines."""
    spike_rows = [feed_row(NOON - WEEK, 1), feed_row(NOON - DAY, 1)] * 6 + [
        feed_row(NOON, 1)
    ] * 5
    counts = detectors.detector_agreement(
        spark, warehouse_of(feed_actions=spike_rows).location
    )
    assert [row[1:] for row in rows_of(counts.filter("metric = 'views'"))] == [
        (False, False, False, 3 * 96 - 5),
        (False, False, True, 2),
        (False, True, False, 2),
        (True, True, True, 1),
    ]


def test_seasonal_weights_exclude_outage_from_fitting_but_not_scoring(
    spark, warehouse_of
):
    rows = []
    for hour, (x1, x7, y) in enumerate([(2, 1, 3), (4, 1, 4), (2, 3, 5), (2, 1, 0)]):
        ts = NOON + hour * HOUR
        rows += [feed_row(ts - DAY, 1)] * 3 * x1 + [feed_row(ts - WEEK, 1)] * 3 * x7
        rows += [feed_row(ts + offset * BUCKET, 1) for offset in (-1, 0, 1)] * y
    [fit] = rows_of(
        detectors.seasonal_weights_fit(spark, warehouse_of(feed_actions=rows).location)
    )
    assert fit[1:] == approx((9, 12, 1, 0.5, 1, 3 * 3**2 / 12))


def test_ingestion_delay_is_reported_as_lag(spark, warehouse_of):
    rows = [
        feed_row(parse_utc("2024-01-30 10:00"), 1),
        feed_row(parse_utc("2024-01-30 10:20"), None, loaded_at=NOON - HOUR),
    ]
    runs = rows_of(
        detectors.latest_closed_bucket(spark, warehouse_of(feed_actions=rows).location)
    )
    lags = {f"{run_time:%H:%M}": lag for run_time, _, _, lag in runs}
    assert [lags[time] for time in ("09:52", "10:07", "10:22", "10:52", "11:07")] == [
        None,
        22,
        37,
        67,
        67,
    ]


def test_higher_thresholds_and_longer_cooldowns_send_fewer_alerts(spark, warehouse_of):
    log = [
        make_alert_log_row(NOON),
        make_alert_log_row(NOON + 2 * HOUR, day_7_diff=0.35),
        make_alert_log_row(NOON + 3 * HOUR),
    ] * 2
    counts = alerts.alert_threshold_sweep(spark, warehouse_of(alerts_log=log).location)
    sweep = {row[3:5]: row[5:] for row in rows_of(counts)}
    assert [sweep[30, hours] for hours in (1, 3, 6)] == [(3, 3), (3, 2), (3, 1)]
    assert [sweep[40, hours] for hours in (1, 3, 6)] == [(2, 2), (2, 2), (2, 1)]


def test_missed_runs_exclude_quiet_hour(spark, warehouse_of):
    entries = [
        ("29 23:30", 0),
        ("30 01:15", 0),
        ("30 01:15", 1),
        ("30 17:00", 1),
        ("30 19:15", 1),
    ]
    log = [
        make_alert_log_row(parse_utc(f"2024-01-{day_and_time}"), is_alert)
        for day_and_time, is_alert in entries
    ]
    summary = alerts.alert_log_summary(
        spark, warehouse_of(alerts_log=log).location
    ).first()
    assert (
        summary.evaluations,
        summary.repeated_rows,
        summary.fired,
        summary.cooling,
    ) == (3, 1, 2, True)
    assert summary.missed_runs == 1 + 1 + 62


def test_experiment_by_day_uses_cumulative_user_totals(spark, warehouse_of):
    rows = (
        make_user_feed_rows(15, 1, 1, 1, 2)
        + make_user_feed_rows(15, 2, 1, 0, 1)
        + make_user_feed_rows(15, 3, 2, 1, 1)
        + make_user_feed_rows(15, 4, 2, 1, 2)
    )
    warehouse = warehouse_of(
        feed_actions=rows + make_user_feed_rows(17, 2, 1, 1, 0),
        experiments=EXPERIMENT_REGISTRY,
    )
    first_day, later_day = rows_of(
        experiments.experiment_by_day(spark, warehouse.location)
    )
    assert first_day[2:] == approx(
        (2, 2, 0.25, 0.75, -math.sqrt(2), 2, 1 - math.sqrt(0.5))
    )
    assert later_day[1] == date(2024, 1, 17) and later_day[2:] == approx(
        (2, 2, 0.75, 0.75, 0, 2, 1)
    )


def test_split_check_excludes_users_in_both_groups(spark, warehouse_of):
    exposures = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 1), (5, 2), (5, 2), (6, 3)]
    rows = [
        row
        for user, group in exposures
        for row in make_user_feed_rows(15, user, group, 0, 1)
    ]
    warehouse = warehouse_of(feed_actions=rows, experiments=EXPERIMENT_REGISTRY)
    [split] = rows_of(experiments.experiment_split_check(spark, warehouse.location))
    assert split[1:] == approx((3, 1, 1, 3, 1, math.erfc(math.sqrt(0.5))))


def test_likers_are_deduplicated_per_baseline_window(spark, warehouse_of):
    baselines = [(NOON - lag, user) for lag in (DAY, WEEK) for user in range(12)] + [
        (NOON - DAY + BUCKET, 0)
    ]
    today = [(NOON - BUCKET, user) for user in range(3)] + [
        (NOON, user) for user in (0, 1, 1)
    ]
    rows = [feed_row(ts, user, "like", os="Web") for ts, user in baselines + today]
    assert rows_of(
        detectors.custom_metric_alerts(spark, warehouse_of(feed_actions=rows).location)
    ) == [
        (datetime(2024, 1, 30, 12, 0), "total", "total", "likers", 2, 4, 4, 0.5, 0.5),
        (datetime(2024, 1, 30, 12, 15), "total", "total", "likers", 0, 4, 4, 1, 1),
    ]


def test_deviation_at_threshold_alerts_in_both_replay_and_monitor(
    spark, warehouse_of, store
):
    """1.5 messages per sender is exactly 30% below 15/7, but slightly under 30% in floating point."""
    baselines = [
        message_row(NOON - lag, n % 7, os="Web")
        for lag in (DAY, WEEK)
        for n in range(15)
    ]
    warehouse = warehouse_of(
        message_actions=baselines
        + [message_row(NOON, n % 2, os="Web") for n in range(3)]
    )
    replay_df = detectors.seasonal_anomaly(spark, warehouse.location)
    log_df = rebuild_log(
        warehouse, store, [Monitor(1, TOTAL, ("mpu",), 0.3)], timedelta(0)
    )
    for df in (replay_df, log_df):
        [alert] = df.filter("metric = 'mpu' AND is_alert = 1").collect()
        assert alert.day_0_value == 1.5 and alert.day_1_diff < 0.3


def test_retention_uses_per_product_cohorts(spark, warehouse_of):
    feed = [
        feed_row(ts, user)
        for ts, user in [
            (parse_utc("1970-01-01"), 1),
            (NOON - WEEK, 1),
            (NOON - WEEK, 2),
        ]
    ]
    warehouse = warehouse_of(feed_actions=feed, message_actions=[message_row(NOON, 1)])
    retention_df = reports.retention_report_job(spark, warehouse.location)
    assert rows_of(
        retention_df.select("product", "days_since", "cohort_users", "retention")
    ) == [
        ("app", 0, 2, 1),
        ("app", 7, 2, 0.5),
        ("feed", 0, 2, 1),
        ("feed", 7, 2, 0),
        ("messenger", 0, 1, 1),
    ]


def test_longer_experiment_increases_sample_size(spark, warehouse_of):
    rows = (
        make_user_feed_rows(14, 1, 0, 1, 1)
        + make_user_feed_rows(13, 1, 0, 0, 1)
        + make_user_feed_rows(13, 2, 3, 0, 2)
        + make_user_feed_rows(15, 3, 1, 1, 1)
    )
    sizing = experiments.experiment_sizing_job(
        spark, warehouse_of(feed_actions=rows).location
    )
    by_case = {row[:2]: row[2:] for row in rows_of(sizing)}
    assert by_case[1, "raw"] == (1, 1, None, None)
    assert by_case[2, "raw"] == approx(
        (2, 0.25, math.sqrt(0.125), 2.8016 * math.sqrt(0.125) * 2)
    )
    assert by_case[14, "linearized"] == approx(by_case[2, "raw"])


def test_variance_reduction_adjusts_for_pre_experiment_covariate(spark, warehouse_of):
    pre_period = [
        make_user_feed_rows(8, user, 0, likes, 1)
        for user, likes in [(1, 0), (2, 1), (3, 1)]
    ] + [make_user_feed_rows(7, 4, 0, 1, 1)]
    experiment_period = [
        make_user_feed_rows(15, 1, 1, 0, 4),
        make_user_feed_rows(15, 2, 1, 1, 4),
        make_user_feed_rows(15, 3, 2, 3, 4),
        make_user_feed_rows(15, 4, 2, 1, 4),
    ]
    warehouse = warehouse_of(
        feed_actions=sum(pre_period + experiment_period, []),
        experiments=EXPERIMENT_REGISTRY,
    )
    [result] = rows_of(
        experiments.experiment_variance_reduction(spark, warehouse.location)
    )
    assert result[1:7] == approx(
        (3, 0.5, 2, 2, (1 / 3 + 1 / 12) / 2, (7 / 12 + 1 / 4) / 2)
    )


def test_bootstrap_difference_histogram_reflects_poisson_weights(spark, warehouse_of):
    """Control CTR is always 0. Treatment CTR is 0 or 1 when only one of its two users has a nonzero weight."""
    rows = (
        make_user_feed_rows(15, 1, 1, 0, 1)
        + make_user_feed_rows(15, 2, 2, 0, 1)
        + make_user_feed_rows(15, 3, 2, 1, 1)
    )
    warehouse = warehouse_of(feed_actions=rows, experiments=EXPERIMENT_REGISTRY)
    bins = (
        experiments.bootstrap_difference_histogram(spark, warehouse.location)
        .orderBy("bin")
        .collect()
    )
    p_zero_weight = math.exp(-1)
    n_valid = bins[0].n_valid
    assert [row.bin for row in bins] == list(range(50)) and sum(
        row.n_replicates for row in bins
    ) == n_valid
    assert bins[0][2:5] == (0.5, 0, 1) and n_valid == approx(
        2000 * (1 - p_zero_weight) * (1 - p_zero_weight**2), rel=0.07
    )
    for edge_bin in (bins[0], bins[-1]):
        assert edge_bin.n_replicates / n_valid == approx(
            p_zero_weight / (1 + p_zero_weight), abs=0.05
        )
