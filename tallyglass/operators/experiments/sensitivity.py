"""Experiment sensitivity from pre-experiment data: minimum detectable effects and CUPED variance reduction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.operators.experiments.significance import moments, welch_test
from tallyglass.operators.experiments.units import (
    ARM,
    CTR,
    Experiments,
    aggregate_cells,
    aggregate_units,
)
from tallyglass.operators.joins import with_group_aggregates
from tallyglass.session import materialize

# Effect size, in standard errors, required for 80% power at a two-sided significance level of 5%.
MDE_MULTIPLIER = 2.8016
HISTORY_DAYS = 7

_MDE_TRANSFORMATIONS = ("raw", "linearized")


def compute_minimum_detectable_effects(
    activity: DataFrame,
    last_date: date,
    durations: Sequence[int],
    groups: Sequence[int],
) -> DataFrame:
    """Compute the minimum detectable CTR difference between two of the equally sized ``groups``.

    Each duration covers the ``n_days`` ending on ``last_date``. Linearized likes are rescaled to CTR units so
    that both transformations are comparable. A unit's counts accumulate backwards in time and are constant
    between its active dates, so identical units are aggregated into cells before being exploded by duration.
    """
    lookback = Window.partitionBy("user_id", "exp_group").orderBy("since")
    since = (F.datediff(F.lit(last_date), event_date()) + 1).alias("since")
    spans = aggregate_units(
        activity.filter(F.col("exp_group").isin(*groups) & (since > 0)),
        "exp_group",
        since,
    ).select(
        "since",
        F.lead("since").over(lookback).alias("next"),
        *[F.sum(column).over(lookback).alias(column) for column in CTR.columns],
    )
    duration_col = F.explode(F.lit(sorted(set(durations)))).alias("n_days")
    weight = F.col("n_units")
    cells = aggregate_cells(spans, ["since", "next"]).select("*", duration_col)
    rates_df = with_group_aggregates(
        cells.filter("since <= n_days AND (next IS NULL OR n_days < next)"),
        ["n_days"],
        CTR.overall(weight).alias("rate"),
        (F.sum(weight * F.col("views")) / F.sum(weight)).alias("mean_views"),
        max_groups=len(durations),
    )
    linearized = F.col("rate") + F.try_divide(
        CTR.linearized(F.col("rate")), "mean_views"
    )
    moments_df = (
        rates_df.withColumns({"raw": CTR.per_unit(), "linearized": linearized})
        .unpivot(
            ["n_days", "n_units"], list(_MDE_TRANSFORMATIONS), "transformation", "value"
        )
        .groupBy("n_days", "transformation")
        .agg(moments("value", "n_units").alias("values"))
    )
    durations_df = activity.sparkSession.range(1).select(duration_col)
    cases = durations_df.withColumn(
        "transformation", F.explode(F.lit(list(_MDE_TRANSFORMATIONS)))
    )
    n_units = F.coalesce("values.n", F.lit(0))
    std_dev = F.sqrt("values.variance")
    standard_error = std_dev * F.sqrt(
        F.try_divide(F.lit(2 * len(set(groups))), n_units)
    )
    return cases.join(moments_df, cases.columns, "left").select(
        *cases.columns,
        n_units.alias("n_units"),
        F.col("values.mean").alias("baseline"),
        std_dev.alias("std_dev"),
        (MDE_MULTIPLIER * standard_error).alias("detectable_diff"),
    )


def welch_with_cuped(
    experiments: Experiments, activity: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Run Welch's t-test on user CTR, with pre-experiment CTR as the CUPED covariate (Deng et al., 2013).

    ``activity`` must start ``history_days`` before the experiments do.
    """
    unit_keys = [*ARM, "user_id"]
    y = CTR.per_unit().alias("y")
    units = aggregate_units(experiments.enrol(activity), *ARM, "first_date").select(
        *unit_keys, "first_date", y
    )
    user_days = aggregate_units(activity, event_date()).withColumnRenamed(
        "user_id", "visitor"
    )
    in_pre_period = F.datediff("first_date", "event_date").between(1, history_days)
    paired = materialize(
        units.dropna(subset="y")
        .join(user_days, (F.col("user_id") == F.col("visitor")) & in_pre_period, "left")
        .groupBy(*unit_keys, "y")
        .agg(CTR.overall().alias("x"))
    )
    # Rounding error from merging partial aggregates can give a constant covariate a tiny nonzero variance.
    theta = F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x")).otherwise(0.0)
    fit_aggs = [
        F.count("x").alias("n_history"),
        F.avg("x").alias("mean_x"),
        theta.alias("theta"),
    ]
    adjustment = F.coalesce(F.col("theta") * (F.col("x") - F.col("mean_x")), F.lit(0))
    fitted_df = with_group_aggregates(
        paired, ["experiment_id"], *fit_aggs, max_groups=experiments.count
    )
    tests = welch_test(
        fitted_df.withColumn("value", F.col("y") - adjustment),
        ["experiment_id", "n_history", "theta"],
    )
    return experiments.complete(tests.drop("df")).fillna(0.0, ["theta"])
