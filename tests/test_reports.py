from datetime import date

import pytest
from pyspark.sql import functions as F
from tallyglass.operators.metrics import audience
from tallyglass.operators.metrics.formulas import (
    FormulaError,
    FormulaMetric,
    evaluate_formulas,
)
from tallyglass.operators.metrics.rollup import ROLLUP_METRICS, activity_rollup
from tallyglass.operators.metrics.slices import TOTAL, Slice
from tallyglass.periods import HOUR
from tallyglass.plans import metrics, metrics_sql
from tallyglass.plans.reports import report_digest
from tallyglass.plans.scenario import AS_OF
from tests.building import parse_utc, feed_row, message_row
from tests.comparing import rows_of, run_sql


def test_user_in_both_logs_is_not_double_counted(warehouse_of):
    event_time = parse_utc("2024-01-30 10:20")
    warehouse = warehouse_of(
        feed_actions=[
            feed_row(event_time, 1, action) for action in ("view", "view", "like")
        ],
        message_actions=[message_row(event_time, 1)],
    )
    hourly_rows = rows_of(
        activity_rollup(warehouse.activity(), HOUR).select("hour_min", *ROLLUP_METRICS)
    )
    assert len(hourly_rows) == 24
    assert hourly_rows[10:12] == [
        ("10:00", 1, 1, 2, 1, 1, 50.0),
        ("11:00", 0, 0, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("metric", "level", "blamed"),
    [
        ("sum(shares)", "os", "metric m"),
        ("user_id", "os", "metric m"),
        ("count(*)", "country", "slice s"),
    ],
)
def test_invalid_formula_error_names_the_metric_or_slice(
    awkward, metric, level, blamed
):
    with pytest.raises(FormulaError, match=blamed):
        evaluate_formulas(
            awkward.feed_activity(),
            [],
            [FormulaMetric("m", metric)],
            [Slice("s", level)],
        )


def test_digest_shows_report_date_or_no_events_message(spark, sample_dir, empty_dir):
    assert (
        "App report for 2024-01-29" in report_digest(spark, sample_dir).first().message
    )
    assert "no events" in report_digest(spark, empty_dir).first().message


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_approx_active_users_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = rows_of(metrics.approx_active_users(spark, data_dir))
    exact_rows = rows_of(run_sql(metrics_sql.EXACT_ACTIVE_USERS, data_dir))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate == (
            *expected[:-1],
            pytest.approx(expected[-1], rel=0.05, abs=1),
        )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_approx_rolling_audiences_are_within_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = rows_of(metrics.approx_weekly_audience(spark, data_dir))
    exact_rows = rows_of(run_sql(metrics_sql.EXACT_ROLLING_AUDIENCES, data_dir))
    for (*estimate, overlap), expected in zip(estimates, exact_rows, strict=True):
        *window, feed_users, senders, total_users = expected
        assert estimate == [
            *window,
            *(
                pytest.approx(n, rel=0.02, abs=1)
                for n in (feed_users, senders, total_users)
            ),
        ]
        assert overlap == pytest.approx(
            feed_users + senders - total_users, abs=0.04 * total_users
        )
        assert 0 <= overlap <= min(estimate[2:4])


def test_sketches_stay_small_and_accurate_for_many_users(spark):
    users_df = spark.range(500_000).select(
        F.col("id").alias("user_id"),
        F.lit("feed").alias("log_name"),
        F.lit(AS_OF).alias("event_time"),
    )
    sketches_df = audience.build_daily_sketches(users_df)
    assert len(sketches_df.first().sketch) < 70_000
    assert audience.estimate_rolling_audience(
        sketches_df
    ).first().users_any == pytest.approx(500_000, rel=0.02)
    assert audience.estimate_active_users(
        users_df, [TOTAL]
    ).first().users == pytest.approx(500_000, rel=0.04)
