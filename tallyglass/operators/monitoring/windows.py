"""Window measures for seasonal anomaly detection.

Each evaluation uses three windows: the evaluated bucket, and the 45 minutes centred on the same time
of day one day and one week earlier. To avoid a range join, each bucket's measures are exploded to the
seven evaluated buckets that depend on them, then summed into the columns ``day_<n>_<measure>``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket, shift_time
from tallyglass.operators.metrics.measures import (
    AUDIENCES,
    MEASURES,
    audience_counts,
    counter_sums,
    aggregate_per_user,
)
from tallyglass.operators.metrics.rollup import dates_of
from tallyglass.operators.metrics.slices import LEVEL, Slice, explode_slices
from tallyglass.periods import BUCKET, DAY, Period, seconds
from tallyglass.sources.activity import COUNTERS

BASELINE_DAYS = (1, 7)
DAYS_AGO = (0, *BASELINE_DAYS)
WINDOW_BUCKETS = 3

# user_id comes first because Spark sorts fastest when the leading column has high cardinality.
_USER_KEYS = ("user_id", "log_name", *LEVEL)


class WindowOffset(NamedTuple):
    """An input bucket's window, zero-based index in that window, and age relative to the evaluated bucket."""

    days_ago: int
    place: int
    age: timedelta


def seasonal_offsets(
    baseline_days: Sequence[int] = BASELINE_DAYS,
) -> list[WindowOffset]:
    """Return offsets for the evaluated bucket and the three buckets of each baseline window."""
    return [WindowOffset(days_ago=0, place=0, age=timedelta(0))] + [
        WindowOffset(days, index, days * DAY + (1 - index) * BUCKET)
        for days in baseline_days
        for index in range(WINDOW_BUCKETS)
    ]


def required_periods(
    judged: Period, baseline_days: Sequence[int] = BASELINE_DAYS
) -> list[Period]:
    """Return the event-time periods needed to evaluate the buckets in ``judged``."""
    return [
        judged,
        *(judged.widened(BUCKET).earlier(days * DAY) for days in baseline_days),
    ]


def explode_offsets(offsets: Sequence[WindowOffset]) -> Column:
    """Build a generator expression that emits one row per offset, with ``age`` in seconds."""
    structs = [
        f"struct({days_ago} AS days_ago, {index} AS place, {seconds(age)} AS age)"
        for days_ago, index, age in offsets
    ]
    return F.expr(f"inline(array({', '.join(structs)}))")


def explode_evaluated_buckets(df: DataFrame) -> DataFrame:
    """Replicate each row for every evaluated bucket that depends on it, using that bucket's ``bucket_time``."""
    exploded = df.select("*", explode_offsets(seasonal_offsets()))
    return exploded.withColumn("bucket_time", shift_time("bucket_time", F.col("age")))


def sum_windows(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures per evaluated bucket and window. Empty windows produce nulls."""
    sums = [
        F.expr(f"sum(if(days_ago = {days}, {name}, null)) AS day_{days}_{name}")
        for days in DAYS_AGO
        for name in measures
    ]
    return df.groupBy(*keys, "bucket_time").agg(*sums)


def window_has_events(days_ago: int) -> Column:
    return F.col(f"day_{days_ago}_feed_rows").isNotNull()


def dates_with_events(windows: DataFrame) -> DataFrame:
    return dates_of(windows.filter(window_has_events(0)))


def buckets_since_previous(user_keys: Sequence[str]) -> Column:
    """Return the number of buckets since the user's previous row, capped at ``WINDOW_BUCKETS``."""
    time = F.unix_seconds("bucket_time")
    previous = F.lag(time).over(Window.partitionBy(*user_keys).orderBy("bucket_time"))
    return F.least((time - previous) / seconds(BUCKET), F.lit(WINDOW_BUCKETS))


def compute_window_measures(
    activity: DataFrame, slices: Sequence[Slice], levels: DataFrame | None = None
) -> DataFrame:
    """Compute the measures of all three windows for each level and bucket with an event in any of them.

    Distinct user counts are made additive by counting each user only in their first bucket of a window:
    the one where the number of buckets since their previous activity exceeds its index in the window.

    Events outside the first slice's levels are kept under a null level, so the result still shows
    which dates had events. If ``levels`` is given, the result is restricted to those levels.
    """
    users = aggregate_per_user(
        activity, "log_name", event_bucket(), *[slice_.level() for slice_ in slices]
    )
    id_columns = ["log_name", "bucket_time", "user_id", *COUNTERS]
    visits = users.unpivot(
        id_columns, [slice_.name for slice_ in slices], *LEVEL
    ).filter(F.col("group_level").isNotNull() | (F.col("slice") == slices[0].name))
    # The "away" column has low cardinality, so pre-aggregate each bucket's users before exploding.
    buckets = (
        _filter_by_levels(visits, levels)
        .withColumn("away", buckets_since_previous(_USER_KEYS))
        .groupBy(*LEVEL, "bucket_time", "away")
        .agg(*counter_sums(), *audience_counts())
    )
    first_visit_counts = {
        name: F.expr(f"if(away > place, {name}, 0)") for name in AUDIENCES
    }
    return sum_windows(
        explode_evaluated_buckets(buckets).withColumns(first_visit_counts),
        LEVEL,
        MEASURES,
    )


def compute_single_bucket_measures(
    activity: DataFrame,
    slices: Sequence[Slice],
    bucket: Period,
    levels: DataFrame | None = None,
) -> DataFrame:
    """Single-bucket version of ``compute_window_measures``. The windows don't overlap, so two aggregations suffice."""
    windows = zip(DAYS_AGO, required_periods(bucket), strict=True)
    days_ago = F.coalesce(
        *[F.when(period.contains("event_time"), days) for days, period in windows]
    )
    users = aggregate_per_user(
        _filter_by_levels(explode_slices(activity, slices), levels),
        *LEVEL,
        days_ago.alias("days_ago"),
    )
    audience_flags = {
        audience: (F.col(counter) > 0).cast("int")
        for audience, counter in AUDIENCES.items()
    }
    return sum_windows(
        users.withColumns({**audience_flags, "bucket_time": F.lit(bucket.start)}),
        LEVEL,
        MEASURES,
    )


def _filter_by_levels(df: DataFrame, levels: DataFrame | None) -> DataFrame:
    return df if levels is None else df.join(levels, list(LEVEL), "left_semi")
