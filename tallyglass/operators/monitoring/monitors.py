"""Evaluate monitored series with the two-baseline detector and convert the results to alert log rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.metrics.catalog import CATALOG
from tallyglass.operators.metrics.rollup import (
    count_buckets,
    explode_buckets,
    collect_event_dates,
)
from tallyglass.operators.metrics.slices import LEVEL
from tallyglass.operators.monitoring.baselines import (
    QUIET_PERIOD,
    monitored_periods,
    unpivot_window_measures,
)
from tallyglass.operators.monitoring.cooldown import (
    COOLDOWN,
    filter_outside_cooldown,
    replay_cooldown,
)
from tallyglass.operators.monitoring.formula_windows import compute_formula_values
from tallyglass.operators.monitoring.seasonal import is_anomalous, with_diffs
from tallyglass.operators.monitoring.watch_list import WatchList
from tallyglass.operators.monitoring.windows import (
    compute_single_bucket_measures,
    compute_window_measures,
)
from tallyglass.periods import Period, merge_periods, within
from tallyglass.sources.alert_log import EVALUATION_KEY, SERIES_KEY
from tallyglass.sources.schemas import ALERTS_LOG
from tallyglass.zones import UTC_ZONE, Zone


def evaluate(
    activity: DataFrame, watch_list: WatchList, judged: Sequence[Period]
) -> DataFrame:
    """Compute metrics and apply ``evaluate_thresholds``, given events for the ``required_periods`` or all history."""
    value_dfs = (
        [
            compute_formula_values(
                activity, watch_list.slices, watch_list.formulas, activity.count()
            )
        ]
        if watch_list.formulas
        else []
    )
    if watch_list.built_in or not value_dfs:
        has_unlisted_levels = any(slice_.levels is None for slice_ in watch_list.slices)
        levels = (
            broadcast_if_small(watch_list.measured().select(*LEVEL), watch_list.weight)
            if has_unlisted_levels
            else None
        )
        if count_buckets(judged) == 1:
            window_measures = compute_single_bucket_measures(
                activity, watch_list.slices, judged[0], levels
            )
        else:
            window_measures = compute_window_measures(
                activity, watch_list.slices, levels
            )
        value_dfs.append(
            unpivot_window_measures(window_measures, watch_list.built_in or CATALOG)
        )
    return evaluate_thresholds(
        reduce(DataFrame.unionByName, value_dfs), watch_list, judged
    )


def evaluate_history(
    activity: DataFrame, watch_list: WatchList, zone: Zone = UTC_ZONE
) -> DataFrame:
    """Run ``evaluate`` for every monitored bucket of every date that has events."""
    return evaluate(
        activity,
        watch_list,
        monitored_periods(collect_event_dates(activity, zone), zone),
    )


def evaluate_thresholds(
    values: DataFrame, watch_list: WatchList, judged: Sequence[Period]
) -> DataFrame:
    """Return values, diffs and the ``stray`` anomaly flag for each watch list row and bucket in ``judged``.

    ``values`` holds the monitored metrics and levels for every window that has events.
    """
    merged_periods = merge_periods(judged, across=QUIET_PERIOD)
    max_rows = (
        (watch_list.weight + 1)
        * len(watch_list.built_in + watch_list.formulas)
        * count_buckets(merged_periods)
    )
    values_in_range = broadcast_if_small(
        values.filter(within("bucket_time", merged_periods)), max_rows
    )
    filled_df = (
        watch_list.measured()
        .select("*", explode_buckets(judged))
        .join(values_in_range, list(EVALUATION_KEY), "left")
        .withColumn(
            "day_0_value", F.coalesce("day_0_value", F.when(~F.col("is_ratio"), 0.0))
        )
    )
    return (
        with_diffs(filled_df)
        .withColumns(
            {
                "group_level": F.col("listed_as"),
                "stray": is_anomalous(F.col("threshold")),
            }
        )
        .drop("listed_as", "threshold", "is_ratio")
    )


def to_log_rows(
    evaluations: DataFrame,
    existing_log: DataFrame | None = None,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Apply the cooldown to evaluations (one per series and bucket) and return rows in the alert log schema.

    ``evaluations`` is read several times, so materialize it first. ``existing_log`` holds the log rows within one
    cooldown of the evaluated buckets. Logged results are final: their alerts suppress both earlier and later
    candidates, and a bucket logged without an alert starts no cooldown.
    """
    candidates = evaluations.filter("stray").select(*EVALUATION_KEY)
    if existing_log is not None:
        eligible_df = candidates.join(
            existing_log.filter("is_alert != 1"), list(EVALUATION_KEY), "left_anti"
        )
        candidates = filter_outside_cooldown(
            eligible_df, existing_log.filter("is_alert = 1"), SERIES_KEY, cooldown
        )
    cooldown_results = replay_cooldown(candidates, SERIES_KEY, cooldown)
    return _to_log_schema(
        evaluations.join(cooldown_results, list(EVALUATION_KEY), "left")
    )


def to_single_bucket_log_rows(
    evaluations: DataFrame, cooldown_log: DataFrame
) -> DataFrame:
    """Like ``to_log_rows`` for a single bucket, given the log rows of other buckets less than one cooldown away."""
    series_in_cooldown = cooldown_log.filter("is_alert = 1").select(
        F.struct(*SERIES_KEY).alias("cooling")
    )
    is_suppressed = series_in_cooldown.filter(
        F.col("cooling") == F.col("series").outer()
    ).exists()
    return _to_log_schema(
        evaluations.withColumn("series", F.struct(*SERIES_KEY)).withColumn(
            "fired", ~is_suppressed
        )
    )


def _to_log_schema(evaluations: DataFrame) -> DataFrame:
    """Project evaluations to the alert log schema, which stores missing numeric values as 0."""
    is_alert = F.when(F.col("stray") & F.col("fired"), 1).otherwise(0)
    return (
        evaluations.withColumn("is_alert", is_alert)
        .select(*ALERTS_LOG.columns)
        .fillna(0)
    )
