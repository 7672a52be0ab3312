import math
import struct
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyglass.functions import clock, distributions, numeric, randomness
from tallyglass.periods import Period, floor_to_bucket, periods_of_dates, within
from tallyglass.session import create_local_df
from tests.building import parse_utc


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function, given one list of values per argument."""

    def evaluate(column_fn, *arguments, dtype="double"):
        names = [f"argument_{position}" for position in range(len(arguments))]
        df = create_local_df(
            spark,
            zip(*arguments, strict=True),
            ", ".join(f"{n} {dtype}" for n in names),
        )
        return df.select(column_fn(*map(F.col, names))).toArrow().column(0).to_pylist()

    return evaluate


def test_rounding_matches_numpy(apply):
    values = [0.125, 1.015, 2.345, -0.125, *(n / 1000 for n in range(-3000, 3000, 5))]
    assert apply(numeric.round_hundredths, values) == list(np.around(values, 2))


def test_percent_text_uses_plain_decimal_notation(apply):
    formatted = apply(
        numeric.percent_text, [20.0, -3.14, 0.5, -0.0, 100.0, 12345678.9, None]
    )
    assert formatted == [
        "20.0%",
        "-3.14%",
        "0.5%",
        "0.0%",
        "100.0%",
        "12345678.9%",
        None,
    ]


def test_deviation_is_symmetric_and_propagates_nulls(apply):
    deviations = apply(
        numeric.deviation, [50, 200, 0, 0, None, 3], [100, 100, 4, 0, 3, None]
    )
    assert deviations == [0.5, 0.5, 1.0, None, None, None]


def test_clock_functions_round_timestamps_down(apply):
    timestamps = [
        parse_utc("1969-12-31 23:59:59.5"),
        parse_utc("2024-01-30 19:14:59.999999"),
    ]
    buckets = apply(clock.bucket_start, timestamps, dtype="timestamp")
    assert buckets == [parse_utc("1969-12-31 23:45"), parse_utc("2024-01-30 19:00")]
    assert apply(clock.utc_date, timestamps, dtype="timestamp") == [
        date(1969, 12, 31),
        date(2024, 1, 30),
    ]
    assert apply(clock.hour_minute, timestamps, dtype="timestamp") == ["23:59", "19:14"]


@pytest.mark.parametrize(
    ("kind", "layout", "bits"), [("bigint", "<q", 63), ("int", "<i", 31)]
)
def test_hash_bucket_matches_standard_xxh64(apply, kind, layout, bits):
    ids = [*range(-500, 500), 2**bits - 1, -(2**bits)]
    expected = [
        xxhash.xxh64_intdigest(struct.pack(layout, value)) % 50 for value in ids
    ]
    assert (
        apply(lambda column: randomness.hash_bucket(column, 50), ids, dtype=kind)
        == expected
    )


def test_student_tail_matches_closed_forms(apply):
    t_stats = [0.0, 1e-9, -0.5, 1.0, 3.0, -8.0]

    def compute_p_values(dof):
        return apply(
            distributions.student_two_sided_tail, t_stats, [dof] * len(t_stats)
        )

    assert compute_p_values(1) == pytest.approx(
        [1 - 2 * math.atan(abs(t)) / math.pi for t in t_stats], rel=1e-12
    )
    assert compute_p_values(2) == pytest.approx(
        [1 - abs(t) / math.sqrt(2 + t * t) for t in t_stats], rel=1e-12
    )
    assert compute_p_values(2e9) == pytest.approx(
        [math.erfc(abs(t) / math.sqrt(2)) for t in t_stats], rel=1e-5, abs=0
    )
    assert compute_p_values(None) == [None] * len(t_stats)


def test_normal_tail_is_capped_and_accurate_for_large_z(apply):
    p_values = apply(distributions.doubled_normal_tail, [-1.0, 0.0, 1.96, 30.0, None])
    assert p_values[:2] == [1.0, 1.0] and p_values[4] is None
    assert p_values[2:4] == pytest.approx(
        [math.erfc(z / math.sqrt(2)) for z in (1.96, 30)], rel=1e-10, abs=0
    )


def test_log_gamma_matches_standard_library(apply):
    values = [*np.logspace(-12, 12, 200), 1.0, 2.0]
    expected = [math.lgamma(value) for value in values]
    assert apply(distributions.log_gamma, values) == pytest.approx(
        expected, rel=1e-13, abs=1e-12
    )


def test_periods_use_utc_regardless_of_input_timezone():
    local_time = datetime(2024, 1, 31, 1, 7, tzinfo=timezone(timedelta(hours=6)))
    assert floor_to_bucket(local_time) == parse_utc("2024-01-30 19:00")
    assert Period.days_before(local_time, 7) == Period.of_dates(
        date(2024, 1, 23), date(2024, 1, 29)
    )


def test_consecutive_dates_merge_into_periods():
    periods = periods_of_dates(date(2024, 1, day) for day in (5, 1, 2, 2, 3, 9, 8))
    assert [(p.first_date.day, p.last_date.day) for p in periods] == [
        (1, 3),
        (5, 5),
        (8, 9),
    ]


def test_within_combines_many_periods_into_one_predicate(apply):
    periods = periods_of_dates(
        date(2020, 1, 1) + timedelta(days=2 * n) for n in range(600)
    )
    timestamps = [parse_utc("2020-01-03 12:00"), parse_utc("2020-01-04")]
    assert apply(
        lambda _: within("argument_0", periods), timestamps, dtype="timestamp"
    ) == [True, False]
