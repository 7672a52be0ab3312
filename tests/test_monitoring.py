import logging
import random
from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tallyglass.jobs import alerts, monitor
from tallyglass.operators import joins
from tallyglass.operators.metrics.formulas import (
    CountMetric,
    Distinct,
    FormulaError,
    FormulaMetric,
)
from tallyglass.operators.metrics.slices import CITY, TOTAL, Slice
from tallyglass.operators.monitoring.cooldown import replay_cooldown
from tallyglass.operators.monitoring.formula_windows import compute_formula_values
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.notifications import ALERT_DASHBOARD
from tallyglass.operators.monitoring.seasonal import is_anomalous, with_diffs
from tallyglass.operators.monitoring.summaries import SummarizedMetrics, summarize
from tallyglass.operators.monitoring.watch_list import Monitor, WatchList
from tallyglass.operators.monitoring.windows import DAYS_AGO, seasonal_offsets
from tallyglass.periods import ALL_TIME, BUCKET, DAY, HOUR, WEEK
from tallyglass.plans import alerts_sql
from tallyglass.plans.alerts import alert_city_breakdown, alert_drilldown
from tallyglass.plans.detectors import configured_monitors_run
from tallyglass.plans.metrics import LIKERS, PLATFORM, RECEIVERS, VIEWS_PER_POST
from tallyglass.plans.scenario import AS_OF
from tallyglass.session import create_local_df
from tallyglass.sources.activity import to_activity
from tallyglass.sources.schemas import FEED, MESSAGES
from tallyglass.sources.store import Store
from tallyglass.zones import Zone
from tests.building import MINUTE, parse_utc, feed_row, make_alert_log_row
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import snapshot_store, stopped_before_writing, read_stored_rows
from tests.work import recorded_work

START = parse_utc("2024-01-01")
EVALUATED_BUCKET = parse_utc("2024-01-30 18:45")


def make_series_df(spark, values):
    rows = [(START + n * BUCKET, "views", value) for n, value in enumerate(values)]
    return create_local_df(
        spark, rows, "bucket_time timestamp, metric string, value double"
    )


def collect_sorted_by_time(df) -> pd.DataFrame:
    return df.orderBy("bucket_time").toArrow().to_pandas()


def make_traffic_drop_events() -> list[dict]:
    """Build evening views for a week ago, yesterday and today: ten users per bucket, one from EVALUATED_BUCKET on."""
    bucket_times = [
        EVALUATED_BUCKET - age + n * BUCKET
        for age in (WEEK, DAY, timedelta(0))
        for n in range(-8, 3)
    ]
    return [
        feed_row(bucket_time, user + 10 * (bucket_time.minute // 15), os="Web")
        for bucket_time in bucket_times
        for user in range(10 if bucket_time < EVALUATED_BUCKET else 1)
    ]


def test_iqr_detector_flags_only_the_spike(spark):
    result = collect_sorted_by_time(
        IqrDetector().judge(make_series_df(spark, [10, 12, 11, 13, 12, 14, 13, 40]))
    )
    assert list(result.is_alert) == [0] * 7 + [1]
    assert result.lower_bound[:4].isna().all()
    assert list(result.lower_bound[4:]) == pytest.approx([5.5, 7.75, 22 / 3, 27.5 / 3])
    assert list(result.upper_bound[4:]) == pytest.approx(
        [17.5, 15.75, 50 / 3, 47.5 / 3]
    )


@pytest.mark.parametrize("window", [1, 4, 5, 8])
def test_iqr_bands_match_pandas(spark, window):
    values = [
        None if n == 30 else value
        for n, value in enumerate(np.random.default_rng(1).random(60))
    ]
    bands = collect_sorted_by_time(
        IqrDetector(distance=2, window=window).bands(make_series_df(spark, values))
    )
    q25, q75 = (
        pd.Series(values).rolling(window, closed="left").quantile(q)
        for q in (0.25, 0.75)
    )
    for bound, fence in (
        (bands.lower_bound, 3 * q25 - 2 * q75),
        (bands.upper_bound, 3 * q75 - 2 * q25),
    ):
        np.testing.assert_allclose(bound, fence.rolling(window, 1, center=True).mean())


def test_value_is_anomalous_only_outside_both_baselines(spark):
    cases = {
        (50, 100, 120): True,
        (51, 100, 120): False,
        (100, 40, 250): False,
        (0, 1, None): False,
    }
    values = create_local_df(
        spark, cases, "day_0_value double, day_1_value double, day_7_value double"
    )
    assert [
        row[0] for row in with_diffs(values).select(is_anomalous(0.5)).collect()
    ] == list(cases.values())


def test_values_at_close_count_distinct_users_with_late_arriving_visits(spark):
    rng, expected = random.Random(2), defaultdict(set)
    visits = []
    for user in [*range(150)] * 5:
        bucket = START + rng.randrange(5) * BUCKET
        visits.append(
            (
                user,
                bucket,
                bucket + rng.choice([0, 1, 1, 7, 7]) * DAY + rng.randrange(5) * BUCKET,
            )
        )
    for (user, bucket, loaded_at), offset in product(visits, seasonal_offsets()):
        if loaded_at < bucket + offset.age + 30 * MINUTE:
            expected[bucket + offset.age, offset.days_ago].add(user)

    visits_df = create_local_df(
        spark, visits, "user_id bigint, event_time timestamp, loaded_at timestamp"
    )
    activity = to_activity({FEED: visits_df.selectExpr("*", "'view' AS action")})
    metrics = SummarizedMetrics(
        WatchList.of(spark, [Monitor(1, TOTAL, ("users_feed",))])
    )
    [part] = metrics.parts
    values = metrics.values_at_close(
        summarize(activity, {0: part}), {part: 0}, lambda: activity, [ALL_TIME]
    )
    actual = {
        (row["bucket_time"], days): round(value * (3 if days else 1), 9)
        for row in values.toArrow().to_pylist()
        for days in DAYS_AGO
        if (value := row[f"day_{days}_value"]) is not None
    }
    assert actual == {window: len(users) for window, users in expected.items()}


def test_suppressed_candidates_do_not_extend_cooldown(spark):
    rows = [
        ("a", START + minute * MINUTE) for minute in (0, 60, 165, 180, 200, 360, 1860)
    ]
    result = replay_cooldown(
        create_local_df(spark, rows, "series string, bucket_time timestamp"), ["series"]
    )
    assert list(collect_sorted_by_time(result).fired) == [
        True,
        False,
        False,
        True,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("hours", [0, 1, 5, 24, 400])
def test_cooldown_matches_sequential_reference_over_many_weeks(spark, hours):
    rng, rows, expected = random.Random(hours), [], []
    for density in (1, 10, 300, 1000):
        last_fired = None
        for bucket_time in (
            START + n * BUCKET for n in range(4000) if rng.randrange(1000) < density
        ):
            should_fire = last_fired is None or bucket_time - last_fired >= hours * HOUR
            last_fired = bucket_time if should_fire else last_fired
            rows += [(density, bucket_time)] * rng.choice([1, 1, 2])
            expected.append(
                (density, bucket_time, should_fire, None if should_fire else last_fired)
            )
    candidates = create_local_df(
        spark, rng.sample(rows, len(rows)), "series int, bucket_time timestamp"
    )
    result = replay_cooldown(candidates, ["series"], hours * HOUR)
    assert_tables_equal(result, create_local_df(spark, expected, result.schema.toDDL()))


def test_monitor_sends_each_alert_exactly_once_after_failure(warehouse_of, store):
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events(),
        alerts_log=[
            make_alert_log_row(EVALUATED_BUCKET - 3 * HOUR, 1),
            make_alert_log_row(EVALUATED_BUCKET - 165 * MINUTE, 1, metric="users_feed"),
        ],
        alert_owners=[{"kind": "metric", "name": "views", "owner": "@example_feed"}],
        chart_links=[
            {
                "slice": "total",
                "metric": "views",
                "url": "https://charts.example.com/c/1",
            }
        ],
    )
    with stopped_before_writing(monitor.ALERT_TOPIC):
        monitor.run_monitor(warehouse, store, AS_OF)
    evaluations = monitor.run_monitor(warehouse, store, AS_OF)
    assert [
        (row.slice, row.metric) for row in evaluations.collect() if row.is_alert
    ] == [("total", "views")]
    assert len(read_stored_rows(store, "alert_log")) == 2 + 15
    assert {row["days_ago"] for row in read_stored_rows(store, "alert_charts")} == {
        0,
        1,
        7,
    }
    [outbox_row] = read_stored_rows(store, "outbox")
    assert "https://charts.example.com/c/1" in outbox_row["message"]
    assert outbox_row["message"].endswith("@example_feed")

    snapshot = snapshot_store(store)
    monitor.run_monitor(warehouse, store, AS_OF)
    assert snapshot_store(store) == snapshot

    next_evaluations = monitor.run_monitor(warehouse, store, AS_OF + BUCKET)
    assert [row.metric for row in next_evaluations.collect() if row.is_alert] == [
        "users_feed"
    ]


def test_first_run_with_alert_stays_within_spark_job_budget(spark, warehouse_of, store):
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events(),
        alerts_log=[
            make_alert_log_row(EVALUATED_BUCKET - HOUR, 1, metric="users_feed")
        ],
        alert_owners=[{"kind": "metric", "name": "views", "owner": "@example_feed"}],
    )
    with recorded_work(spark) as work:
        monitor.run_monitor(warehouse, store, AS_OF)
    assert len(read_stored_rows(store, "outbox")) == 1
    assert work.n_jobs <= 24


@pytest.mark.parametrize("following", ["catch_up", "run_monitor", "send_notifications"])
def test_next_job_sends_alerts_from_interrupted_catch_up_exactly_once(
    warehouse_of, store, following
):
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events(),
        alerts_log=[make_alert_log_row(EVALUATED_BUCKET - HOUR)],
    )
    with stopped_before_writing(monitor.ALERT_TOPIC):
        monitor.catch_up(warehouse, store, AS_OF)
    kwargs = {} if following == "send_notifications" else {"as_of": AS_OF + BUCKET}
    for _ in range(2):
        getattr(monitor, following)(warehouse, store, **kwargs)
    sent_alerts = sorted(
        (row["bucket_time"], row["subject"][-1])
        for row in read_stored_rows(store, "outbox")
    )
    assert sent_alerts == [
        (EVALUATED_BUCKET, "users_feed"),
        (EVALUATED_BUCKET, "views"),
    ]


def test_formula_metrics_support_log_cooldown_charts_and_outbox(warehouse_of, store):
    viewers = CountMetric(
        "viewers",
        Distinct("if(action = 'view', user_id, null)"),
        label="People who viewed",
    )
    monitors = [
        Monitor(
            1,
            PLATFORM,
            (viewers, FormulaMetric("top_user", "max(user_id)", is_ratio=True)),
            0.8,
        )
    ]
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events()
        + [
            feed_row(EVALUATED_BUCKET - 9 * BUCKET, user, os="Web")
            for user in (37, 38, 39)
        ],
        alert_owners=[{"kind": "slice", "name": "platform", "owner": "@example_web"}],
    )

    def run(as_of):
        return monitor.judge_new_buckets(
            warehouse, store, monitors, as_of, recipient="on-call"
        )

    with stopped_before_writing("alert_charts"):
        run(AS_OF)
    run(AS_OF)
    [outbox_row] = read_stored_rows(store, "outbox")
    assert (outbox_row["subject"], outbox_row["recipient"]) == (
        ["platform", "web", "viewers"],
        "on-call",
    )
    assert outbox_row["message"].startswith("People who viewed") and outbox_row[
        "message"
    ].endswith("@example_web")
    chart_points = {
        (row["days_ago"], row["value"])
        for row in read_stored_rows(store, "alert_charts")
    }
    assert chart_points == {(0, 1), (0, 3), (0, 10), (1, 10), (7, 10)}

    snapshot = snapshot_store(store)
    assert run(AS_OF).count() == 0 and snapshot_store(store) == snapshot
    next_evaluations = run(AS_OF + BUCKET)
    assert (
        next_evaluations.count() == 4
        and next_evaluations.where("day_1_diff > 0.8 AND is_alert = 0").count() == 1
    )


def test_total_outage_alerts_and_incremental_runs_match_single_run(
    spark, warehouse_of, store
):
    pre_outage_rows = [
        row
        for row in make_traffic_drop_events()
        if row["event_time"] < EVALUATED_BUCKET
    ]
    warehouse = warehouse_of(
        feed_actions=[*pre_outage_rows, feed_row(EVALUATED_BUCKET + 7 * HOUR, 1)]
    )
    monitors = [Monitor(1, TOTAL, ("views",), 0.9)]
    single_run_store = Store.scratch(spark)
    for as_of in (EVALUATED_BUCKET, EVALUATED_BUCKET + HOUR):
        log_df = monitor.judge_new_buckets(warehouse, store, monitors, as_of)
    assert rows_of(log_df.select("day_0_value", "is_alert")) == [(0, 0)] * 3 + [(0, 1)]

    for target_store in (store, single_run_store):
        monitor.judge_new_buckets(warehouse, target_store, monitors)
    assert snapshot_store(store) == snapshot_store(single_run_store)


def test_merged_counts_match_full_window_aggregates(awkward):
    viewed_posts_sql = "count(DISTINCT if(action = 'view', post_id, null))"
    aggregates = [
        FormulaMetric("likers", "count(DISTINCT if(action = 'like', user_id, null))"),
        FormulaMetric(
            "views_per_post",
            f"try_divide(sum(views), {viewed_posts_sql})",
            is_ratio=True,
        ),
        FormulaMetric("receivers", "count(DISTINCT receiver_id)", log_name=MESSAGES),
    ]
    activity = awkward.activity()
    slices = [TOTAL, PLATFORM, CITY]
    merged = compute_formula_values(
        activity, slices, [LIKERS, VIEWS_PER_POST, RECEIVERS]
    )
    assert_tables_equal(merged, compute_formula_values(activity, slices, aggregates))


@pytest.mark.parametrize(
    ("watched", "metric", "error", "blamed"),
    [
        (TOTAL, "likers", ValueError, "unknown metric 'likers'"),
        (CITY, "views", ValueError, "lists its levels"),
        (
            TOTAL,
            CountMetric("views", Distinct("post_id")),
            ValueError,
            "several definitions",
        ),
        (
            TOTAL,
            CountMetric("reached", Distinct("receiver_id")),
            FormulaError,
            "metric reached",
        ),
        (Slice("group", "exp_group", ("1",)), "messages", FormulaError, "slice group"),
    ],
)
def test_invalid_monitor_config_raises_before_any_write(
    awkward, store, watched, metric, error, blamed
):
    with pytest.raises(error, match=blamed):
        monitor.run_monitor(
            awkward, store, AS_OF, [Monitor(1, watched, ("views", metric))]
        )
    assert not store.exists("")


def test_twelve_thousand_configured_monitors_all_run(spark, warehouse_of):
    specs = [
        {
            "monitor_id": n,
            "slice": "city",
            "group_levels": [f"Town {n}"],
            "metrics": ["views"],
        }
        for n in range(12_000)
    ]
    warehouse = warehouse_of(
        feed_actions=[feed_row(EVALUATED_BUCKET, 1, city="Town 11999")],
        monitor_specs=specs,
    )
    evaluations = configured_monitors_run(spark, warehouse.location)
    assert evaluations.selectExpr(
        "count(*)", "max_by(monitor_id, day_0_value)"
    ).first() == (12_000 * 92, 11_999)


def test_series_with_two_monitors_is_logged_once_using_stricter_threshold(
    warehouse_of, store
):
    monitors = [
        Monitor(1, TOTAL, ("views",), threshold=0.95),
        Monitor(2, TOTAL, ("views",), threshold=0.5),
    ]
    log_df = monitor.rebuild_log(
        warehouse_of(feed_actions=make_traffic_drop_events()), store, monitors
    )
    assert (log_df.count(), log_df.where("is_alert = 1").count()) == (3 * 92, 2)


def test_monitor_skips_first_hour_of_day(warehouse_of, store):
    warehouse = warehouse_of(feed_actions=[feed_row(parse_utc("2024-01-30 01:05"), 1)])
    assert (
        monitor.run_monitor(warehouse, store, parse_utc("2024-01-30 01:07")).count()
        == 0
    )


def test_catch_up_is_idempotent(warehouse_of, store):
    warehouse = warehouse_of(
        feed_actions=make_traffic_drop_events(),
        alerts_log=[make_alert_log_row(EVALUATED_BUCKET - HOUR)],
    )
    assert monitor.catch_up(warehouse, store, AS_OF).count() == 4 * 15
    assert monitor.catch_up(warehouse, store, AS_OF).count() == 0
    assert len(read_stored_rows(store, "alert_log")) == 1 + 4 * 15


def test_rebuild_log_overwrites_existing_log(awkward, warehouse_of, store):
    monitor.rebuild_log(awkward, store)
    assert (
        monitor.rebuild_log(
            warehouse_of(feed_actions=make_traffic_drop_events()), store
        ).count()
        == 3 * 92 * 15
    )


@pytest.mark.parametrize(
    ("job", "charts", "alerting"),
    [
        (alerts.run_iqr_alerts, "iqr_charts", ["users_feed", "views"]),
        (alerts.run_day_ago_alert, "day_ago_charts", ["users_feed"]),
    ],
)
def test_alert_jobs_write_one_message_and_chart_per_alert(
    warehouse_of, store, job, charts, alerting
):
    warehouse = warehouse_of(feed_actions=make_traffic_drop_events())
    job(warehouse, store, AS_OF - BUCKET)
    assert snapshot_store(store) == {}

    for _ in range(2):
        job(warehouse, store, AS_OF)
    outbox_rows = read_stored_rows(store, "outbox")
    assert sorted(row["subject"][0] for row in outbox_rows) == alerting
    assert all(
        "Current value: 1.0" in row["message"] and "90.0%" in row["message"]
        for row in outbox_rows
    )
    assert sorted(row["metric"] for row in read_stored_rows(store, charts)) == sorted(
        alerting * (96 + 76)
    )


def test_alert_charts_and_messages_use_given_time_zone(warehouse_of, store):
    alerts.run_day_ago_alert(
        warehouse_of(feed_actions=make_traffic_drop_events()),
        store,
        AS_OF,
        zone=Zone.named("Asia/Tokyo"),
    )
    assert (
        "Time: 2024-01-31 03:45 Asia/Tokyo"
        in read_stored_rows(store, "outbox")[0]["message"]
    )
    chart_times = sorted(
        (str(row["event_date"]), row["hour_min"])
        for row in read_stored_rows(store, "day_ago_charts")
    )
    assert (chart_times[0], chart_times[-1]) == (
        ("2024-01-30", "00:00"),
        ("2024-01-31", "03:45"),
    )


def test_day_ago_alert_finds_baseline_just_after_midnight(warehouse_of, store):
    warehouse = warehouse_of(feed_actions=[feed_row(parse_utc("2024-01-28 23:50"), 1)])
    result = alerts.run_day_ago_alert(
        warehouse, store, parse_utc("2024-01-30 00:07")
    ).first()
    assert (result.value, result.day_ago_value, result.is_alert) == (0, 1, 1)


@pytest.mark.parametrize(
    ("metric", "values"),
    [("ctr", (1, 0.5)), ("lpu", (1, 1)), ("vpu", (1, 2)), ("mpu", (1, 3))],
)
def test_day_ago_alert_supports_catalogue_ratio_metrics(
    warehouse_of, store, metric, values
):
    today = [feed_row(EVALUATED_BUCKET, 1, action) for action in ("like", "view")]
    yesterday = [
        feed_row(EVALUATED_BUCKET - DAY, 1, action)
        for action in ("like", "view", "view")
    ]
    warehouse = warehouse_of(
        feed_actions=today + yesterday, message_actions=today[:1] + yesterday
    )
    result = alerts.run_day_ago_alert(warehouse, store, AS_OF, metric).first()
    assert (result.value, result.day_ago_value) == values


def test_day_ago_alert_rejects_unknown_metric_and_lists_valid_ones(awkward, store):
    with pytest.raises(
        ValueError, match="unknown metric 'shares'; choose from users_feed"
    ):
        alerts.run_day_ago_alert(awkward, store, AS_OF, "shares")


def test_notifications_include_chart_link_and_end_with_owner_mentions(awkward, store):
    for _ in range(2):
        notifications = monitor.send_notifications(awkward, store)
    assert_tables_equal(
        notifications.drop("message"),
        run_sql(alerts_sql.ALERT_ROUTING, awkward.location),
    )
    assert len(read_stored_rows(store, "outbox")) == notifications.count()
    for row in notifications.collect():
        level = [] if row.slice == "total" else [row.slice, row.group_level]
        for text in ("View count", row.chart_url or "", ALERT_DASHBOARD, *level):
            assert text in row.message
        assert row.message.endswith(row.mentions)


def test_invalid_monitor_specs_log_warnings(spark, awkward_dir, caplog):
    with caplog.at_level(logging.WARNING):
        evaluations = configured_monitors_run(spark, awkward_dir)
    assert "monitor 3 names unknown metric 'reposts'" in caplog.messages
    assert "monitor 5 names unknown slice 'carrier'" in caplog.messages
    assert rows_of(evaluations.select("monitor_id").distinct()) == [
        (1,),
        (2,),
        (3,),
        (6,),
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (alert_drilldown, alerts_sql.ALERT_CHARTS),
        (alert_city_breakdown, alerts_sql.TOP_MOVING_CITIES),
    ],
    ids=["charts", "cities"],
)
def test_drilldowns_match_sql_when_alerts_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    assert_tables_equal(query(spark, awkward_dir), run_sql(statement, awkward_dir))
