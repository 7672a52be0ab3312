"""Alert cooldown: a candidate is suppressed if another alert in its series fired shortly before.

A suppressed candidate doesn't extend the cooldown, so each decision depends on all earlier ones.
To avoid one sequential scan of a long history, it is split into weeks of at most 672 buckets.
Each week independently computes its last alert time for every candidate that could fire first.
Folding these short summaries in order then gives each week's initial state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.periods import WEEK, seconds

COOLDOWN = timedelta(hours=3)

_MICROS_PER_SECOND = 1_000_000
_NEVER_FIRED = -(2**62)


def replay_cooldown(
    candidates: DataFrame, keys: Sequence[str], cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Apply the cooldown, returning ``fired`` and ``suppressed_by`` per series and distinct ``bucket_time``."""
    weeks = _apply_cooldown_by_week(candidates, keys, F.lit(seconds(cooldown)))
    time = F.col("time")
    last_fired = F.array_max(F.filter("fired", lambda fired_at: fired_at <= time))
    return weeks.withColumn("time", F.explode("times")).select(
        *keys,
        F.timestamp_micros(time).alias("bucket_time"),
        (last_fired == time).alias("fired"),
        F.when(last_fired < time, F.timestamp_micros(last_fired)).alias(
            "suppressed_by"
        ),
    )


def filter_outside_cooldown(
    candidates: DataFrame,
    alerts: DataFrame,
    keys: Sequence[str],
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Drop candidates that are less than one cooldown before or after an alert in the same series.

    The range join is binned by cooldown, so each candidate is compared with a few alerts however long the history.
    """
    cooldown_micros = seconds(cooldown) * _MICROS_PER_SECOND
    time = F.unix_micros("bucket_time")
    if not cooldown_micros:
        return candidates
    bin_start = time - F.pmod(time, cooldown_micros)
    alert_bins = alerts.select(
        F.struct(*keys).alias("alert_series"),
        time.alias("alert_time"),
        F.explode(
            F.array(bin_start - cooldown_micros, bin_start, bin_start + cooldown_micros)
        ).alias("alert_slot"),
    )
    keys_match = (F.struct(*keys) == F.col("alert_series")) & (
        bin_start == F.col("alert_slot")
    )
    return candidates.join(
        alert_bins,
        keys_match & F.abs(time - F.col("alert_time")).between(1, cooldown_micros - 1),
        "left_anti",
    )


def count_fired(
    candidates: DataFrame, keys: Sequence[str], cooldown_seconds: Column
) -> DataFrame:
    """Count distinct ``candidates`` and ``fired`` alerts per series. The cooldown may reference key columns."""
    weeks = _apply_cooldown_by_week(candidates, keys, cooldown_seconds)
    return weeks.groupBy(*keys).agg(
        F.sum(F.size("times")).alias("candidates"),
        F.sum(F.size("fired") - 1).alias("fired"),
    )


def _apply_cooldown_by_week(
    candidates: DataFrame, keys: Sequence[str], cooldown_seconds: Column
) -> DataFrame:
    """Return sorted ``times`` and ``fired`` per series and week. ``fired`` starts with the last earlier alert."""
    cooldown_micros = cooldown_seconds.cast("long") * _MICROS_PER_SECOND
    times = F.col("times")

    def can_fire(time: Column, last_fired: Column) -> Column:
        return time - last_fired >= cooldown_micros

    def compute_outcome(first: Column) -> Column:
        last = F.aggregate(
            times, first, lambda acc, t: F.when(can_fire(t, acc), t).otherwise(acc)
        )
        return F.struct(first.alias("first"), last.alias("last"))

    def append_week_end_state(states: Column, summary: Column) -> Column:
        last_fired = F.element_at(states, -1)
        eligible_outcomes = F.filter(
            summary["outcomes"], lambda outcome: can_fire(outcome["first"], last_fired)
        )
        return F.array_append(
            states, F.coalesce(F.get(eligible_outcomes, 0)["last"], last_fired)
        )

    def append_if_fired(fired_times: Column, time: Column) -> Column:
        should_fire = can_fire(time, F.element_at(fired_times, -1))
        return F.when(should_fire, F.array_append(fired_times, time)).otherwise(
            fired_times
        )

    time = F.unix_micros("bucket_time")
    week_start = (time - F.pmod(time, seconds(WEEK) * _MICROS_PER_SECOND)).alias("week")
    weeks = candidates.groupBy(*keys, week_start).agg(
        F.sort_array(F.collect_set(time)).alias("times")
    )

    # An alert from an earlier week can only suppress candidates within one cooldown of this week's first.
    max_suppressed = F.size(F.filter(times, lambda t: ~can_fire(t, times[0])))
    outcomes = F.transform(F.slice(times, 1, max_suppressed + 1), compute_outcome)
    summaries = F.sort_array(
        F.collect_list(F.struct("week", outcomes.alias("outcomes")))
    ).alias("summaries")
    initial_states = F.aggregate(
        "summaries", F.array(F.lit(_NEVER_FIRED)), append_week_end_state
    )
    state_structs = F.arrays_zip(
        F.col("summaries.week").alias("week"), initial_states.alias("last_before")
    )
    week_states = (
        weeks.groupBy(*keys).agg(summaries).select(*keys, F.inline(state_structs))
    )
    return weeks.join(week_states, [*keys, "week"]).select(
        *keys,
        times,
        F.aggregate(times, F.array("last_before"), append_if_fired).alias("fired"),
    )
