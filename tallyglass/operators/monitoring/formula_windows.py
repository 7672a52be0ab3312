"""Formula metric evaluation over the seasonal detector's current window and two baseline windows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket, shift_time
from tallyglass.operators.metrics.formulas import (
    Formula,
    FormulaMetric,
    QuantileAggregator,
    CountAggregator,
    group_metrics_by_kind,
    group_metrics_by_log,
    evaluate_formulas,
)
from tallyglass.operators.metrics.slices import LEVEL, Slice
from tallyglass.operators.monitoring.baselines import VALUE_COLUMNS
from tallyglass.operators.monitoring.windows import (
    BASELINE_DAYS,
    DAYS_AGO,
    WINDOW_BUCKETS,
    buckets_since_previous,
    sum_windows,
    explode_evaluated_buckets,
)
from tallyglass.periods import BUCKET, DAY, seconds
from tallyglass.sizing import repartition_by_keys

_WINDOW_KEYS = ("centre", "is_baseline")


def compute_formula_values(
    activity: DataFrame,
    slices: Sequence[Slice],
    metrics: Sequence[Formula],
    n_events: int = 0,
) -> DataFrame:
    """Compute the current value and both baselines per level, metric and bucket with events in any window.

    Empty windows yield null. If given, ``n_events`` scales the partition count for distinct-count and percentile sorts.
    """
    metric_dfs = []
    for events, log_metrics in group_metrics_by_log(activity, metrics):
        counts, percentiles, aggregates = group_metrics_by_kind(log_metrics)
        metric_dfs += (
            [_of_counts(events, slices, CountAggregator(counts), n_events)]
            if counts
            else []
        )
        metric_dfs += (
            [
                _evaluate_percentiles(
                    events, slices, QuantileAggregator(percentiles), n_events
                )
            ]
            if percentiles
            else []
        )
        metric_dfs += (
            [_evaluate_aggregates(events, slices, aggregates)] if aggregates else []
        )
    return scale_baselines_to_bucket(reduce(DataFrame.unionByName, metric_dfs), metrics)


def scale_baselines_to_bucket(
    values: DataFrame, metrics: Sequence[Formula]
) -> DataFrame:
    """Scale the baselines of non-ratio metrics from a full window down to one bucket."""
    is_ratio = F.col("metric").isin(
        [metric.name for metric in metrics if metric.is_ratio]
    )
    divisor = F.when(is_ratio, 1).otherwise(WINDOW_BUCKETS)
    return values.withColumns(
        {name: F.col(name) / divisor for name in VALUE_COLUMNS[1:]}
    )


def pivot_windows(windows: DataFrame) -> DataFrame:
    """Pivot ``value`` on ``days_ago`` into three columns per evaluated bucket, level and metric."""
    return sum_windows(windows, [*LEVEL, "metric"], ["value"]).select(
        "bucket_time", *LEVEL, "metric", *VALUE_COLUMNS
    )


def _of_counts(
    events: DataFrame,
    slices: Sequence[Slice],
    aggregator: CountAggregator,
    n_events: int,
) -> DataFrame:
    """Evaluate count metrics from per-bucket totals, counting a distinct value only in its first bucket of a window."""
    member_keys = [*aggregator.members, *LEVEL]
    buckets = (
        repartition_by_keys(
            aggregator.reduce(events, [event_bucket()], slices, n_events),
            member_keys,
            n_events,
        )
        .withColumn("away", buckets_since_previous(member_keys))
        .groupBy(*LEVEL, "bucket_time", "away")
        .agg(*aggregator.counts())
    )
    first_seen = {
        name: F.expr(f"if(away > place, {name}, 0)") for name in aggregator.members
    }
    windows = sum_windows(
        explode_evaluated_buckets(buckets).withColumns(first_seen),
        LEVEL,
        [*aggregator.members, *aggregator.amounts],
    )
    metric_structs = [
        F.struct(
            F.lit(metric.name).alias("metric"),
            *[
                aggregator.value(metric, f"day_{days}_").alias(f"day_{days}_value")
                for days in DAYS_AGO
            ],
        )
        for metric in aggregator.metrics
    ]
    return windows.select("bucket_time", *LEVEL, F.inline(F.array(*metric_structs)))


def _evaluate_percentiles(
    events: DataFrame,
    slices: Sequence[Slice],
    aggregator: QuantileAggregator,
    n_events: int,
) -> DataFrame:
    counts = aggregator.reduce(events, [event_bucket()], slices)
    return _align_to_evaluated_buckets(
        aggregator.evaluate(
            counts,
            _WINDOW_KEYS,
            lambda df: _explode_windows(df, "bucket_time"),
            n_events,
        )
    )


def _evaluate_aggregates(
    events: DataFrame, slices: Sequence[Slice], metrics: Sequence[FormulaMetric]
) -> DataFrame:
    return _align_to_evaluated_buckets(
        evaluate_formulas(
            _explode_windows(events, event_bucket()), _WINDOW_KEYS, metrics, slices
        )
    )


def _explode_windows(df: DataFrame, bucket: Column | str) -> DataFrame:
    """Explode each row into its own bucket and three baseline windows, which are shared by both baselines."""
    exploded = df.selectExpr(
        "*", "stack(4, false, 0, true, -1, true, 0, true, 1) AS (is_baseline, offset)"
    )
    return exploded.withColumn(
        "centre", shift_time(bucket, F.col("offset") * seconds(BUCKET))
    )


def _align_to_evaluated_buckets(windows: DataFrame) -> DataFrame:
    day_offsets = F.when(F.col("is_baseline"), F.lit(list(BASELINE_DAYS))).otherwise(
        F.lit([0])
    )
    exploded = windows.withColumn("days_ago", F.explode(day_offsets))
    return pivot_windows(
        exploded.withColumn(
            "bucket_time", shift_time("centre", F.col("days_ago") * seconds(DAY))
        )
    )
