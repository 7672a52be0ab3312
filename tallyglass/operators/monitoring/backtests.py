"""Full-history backtests of detector agreement and baseline accuracy."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket
from tallyglass.functions.numeric import snap_to_zero
from tallyglass.operators.metrics.measures import MEASURES, counter_sums
from tallyglass.operators.metrics.rollup import (
    date_buckets,
    fill_buckets,
    filter_by_dates,
)
from tallyglass.operators.metrics.slices import TOTAL
from tallyglass.operators.monitoring.baselines import (
    is_monitored,
    unpivot_window_measures,
)
from tallyglass.operators.monitoring.day_ago import (
    detect_day_ago_anomalies,
    with_day_ago_value,
)
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.seasonal import (
    STANDARD_THRESHOLD,
    is_anomalous,
    with_diffs,
)
from tallyglass.operators.monitoring.windows import (
    WINDOW_BUCKETS,
    dates_with_events,
    sum_windows,
    explode_evaluated_buckets,
    compute_window_measures,
)
from tallyglass.session import materialize

# Baselines whose squared correlation is this close to 1 are collinear, up to rounding.
_COLLINEAR = 1e-14
_VARIABLES = ("x1", "x7", "y")


def compare_detectors(activity: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Count the buckets flagged by each combination of the three detectors, per metric."""
    windows = materialize(compute_window_measures(activity, [TOTAL]))
    current_measures = windows.select(
        "bucket_time", *[F.col(f"day_0_{m}").alias(m) for m in MEASURES]
    )
    rollup = fill_buckets(current_measures, date_buckets(dates_with_events(windows)))

    is_alert = F.col("is_alert") == 1
    series = detect_day_ago_anomalies(with_day_ago_value(rollup, metrics)).withColumn(
        "by_day_ago", is_alert
    )
    series = IqrDetector().judge(series).withColumn("by_iqr", is_alert)
    seasonal_anomalies = (
        with_diffs(unpivot_window_measures(windows, metrics))
        .filter(is_monitored() & is_anomalous(STANDARD_THRESHOLD))
        .select("bucket_time", "metric", F.lit(True).alias("by_seasonal"))
    )
    return (
        series.join(seasonal_anomalies, ["bucket_time", "metric"], "left")
        .fillna(False)
        .groupBy("metric", "by_day_ago", "by_iqr", "by_seasonal")
        .agg(F.count("*").alias("n_buckets"))
    )


def fit_baseline_weights(
    activity: DataFrame, key: str, counter: str = "views"
) -> DataFrame:
    """Regress a bucket's count on its two baselines for each non-null ``key``.

    Buckets missing either baseline are dropped. The fit also excludes outliers, where the count is
    at most half of both baselines or at least twice both; ``mse`` includes them.
    All models are computed in one aggregation, and a model is null unless its solution is unique.
    """
    buckets = activity.groupBy(key, event_bucket()).agg(*counter_sums())
    measures = list(dict.fromkeys(["feed_rows", counter]))
    windows = materialize(
        sum_windows(explode_evaluated_buckets(buckets), [key], measures)
    )

    # Scaling the count up, instead of the baselines down, keeps all sums exact integers.
    observations = filter_by_dates(windows, dates_with_events(windows)).select(
        key,
        F.col(f"day_1_{counter}").alias("x1"),
        F.col(f"day_7_{counter}").alias("x7"),
        (F.coalesce(f"day_0_{counter}", F.lit(0)) * WINDOW_BUCKETS).alias("y"),
    )
    x1, x7, y = map(F.col, _VARIABLES)
    is_inlier = (2 * y > F.least(x1, x7)) & (y < 2 * F.greatest(x1, x7))
    moments = (
        observations.filter(F.col(key).isNotNull() & (x1 > 0) & (x7 > 0))
        .groupBy(key)
        .agg(
            _exact_moments_aggregate(is_inlier).alias("fit"),
            _exact_moments_aggregate(F.lit(True)).alias("scored"),
        )
    )

    fit, scored = F.col("fit"), F.col("scored")
    determinant = fit.x1_x1 * fit.x7_x7 - fit.x1_x7 * fit.x1_x7
    divisor = F.when(determinant > _COLLINEAR * fit.x1_x1 * fit.x7_x7, determinant)
    w1 = (fit.x7_x7 * fit.x1_y - fit.x1_x7 * fit.x7_y) / divisor
    w7 = (fit.x1_x1 * fit.x7_y - fit.x1_x7 * fit.x1_y) / divisor

    def mean_residual(stats: Column) -> Column:
        return stats.y - w1 * stats.x1 - w7 * stats.x7

    prediction_variance = (
        w1 * w1 * scored.x1_x1 + 2 * w1 * w7 * scored.x1_x7 + w7 * w7 * scored.x7_x7
    )
    residual_variance = (
        scored.y_y - 2 * (w1 * scored.x1_y + w7 * scored.x7_y) + prediction_variance
    )
    bias = mean_residual(scored) - mean_residual(fit)
    return moments.select(
        key,
        fit.n.alias("n_fit"),
        scored.n.alias("n_scored"),
        snap_to_zero(mean_residual(fit) / WINDOW_BUCKETS).alias("intercept"),
        snap_to_zero(w1).alias("weight_1"),
        snap_to_zero(w7).alias("weight_7"),
        snap_to_zero(
            (F.abs(residual_variance) + bias * bias) / WINDOW_BUCKETS**2
        ).alias("mse"),
    )


def _exact_moments_aggregate(condition: Column) -> Column:
    """Aggregate the count, means and covariances of the integer variables, rounding only after centring."""
    n = F.count_if(condition)
    decimals = {
        name: F.when(condition, F.col(name)).cast("decimal(18,0)")
        for name in _VARIABLES
    }
    means = [
        F.try_divide(F.sum(decimals[name]).cast("double"), n).alias(name)
        for name in _VARIABLES
    ]
    covariances = [
        F.try_divide(
            (
                n * F.sum(decimals[a] * decimals[b])
                - F.sum(decimals[a]) * F.sum(decimals[b])
            ).cast("double"),
            n * n,
        ).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(_VARIABLES, 2)
    ]
    return F.struct(n.alias("n"), *means, *covariances)
