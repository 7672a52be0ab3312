"""Fit the CTR smoothing strength, the concentration parameter of a beta-binomial model."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.distributions import log_gamma
from tallyglass.operators.experiments.units import CTR, Ratio, aggregate_cells
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.session import materialize

STRENGTH_RANGE = (0.1, 10_000.0)

# Each grid search pass tries this many log-spaced steps on either side of the current best
# strength, and the next pass subdivides one step. Four passes give 0.01% precision.
_STEPS = 16
_PASSES = 4


def fit_smoothing_strength(
    units: DataFrame, key: str, ratio: Ratio = CTR, max_groups: int | None = None
) -> DataFrame:
    """Find the ``strength`` that maximizes ``log_likelihood`` per group, using the group's rate as the prior mean.

    Units with no trials, or with more successes than trials, are excluded. The fit is null if the
    rate is 0 or 1.
    """
    successes, trials = map(F.col, ratio.columns)
    cells = aggregate_cells(
        units.filter((trials > 0) & (successes <= trials)), [key], ratio
    )
    n_units = F.col("n_units")
    rate = F.col("global_ctr")
    strength = F.col("strength")
    group_stats = cells.groupBy(key).agg(
        F.sum(n_units).alias("n_units"), ratio.overall(n_units).alias("global_ctr")
    )

    # A unit's likelihood is a ratio of three rising factorials, each depending on one count.
    factors = {"successes": successes, "failures": trials - successes, "trials": trials}
    terms = materialize(
        cells.unpivot(
            [key, "n_units"],
            [column.alias(name) for name, column in factors.items()],
            "factor",
            "count",
        )
        .groupBy(key, "factor", "count")
        .agg(F.sum(n_units).alias("n_units"))
    )
    factor = F.col("factor")
    prior_fraction = (
        F.when(factor == "successes", rate)
        .when(factor == "failures", 1 - rate)
        .otherwise(1.0)
    )
    exponent = F.when(factor == "trials", -n_units).otherwise(n_units)
    log_likelihood = F.sum(exponent * _log_pochhammer(F.col("base"), F.col("count")))

    lower, upper = STRENGTH_RANGE
    best_fit = group_stats.filter((rate > 0) & (rate < 1)).withColumn(
        "strength", F.lit(math.sqrt(lower * upper))
    )
    log_step = math.log(upper / lower) / 2
    for _ in range(_PASSES):
        log_step /= _STEPS
        multipliers = [math.exp(log_step * n) for n in range(-_STEPS, _STEPS + 1)]
        clamped_strength = F.greatest(
            F.lit(lower), F.least(F.lit(upper), strength * F.col("multiple"))
        )
        best_fit = (
            terms.join(
                broadcast_if_small(best_fit.select(key, rate, strength), max_groups),
                key,
            )
            .withColumn("multiple", F.explode(F.lit(multipliers)))
            .withColumn("strength", clamped_strength)
            .withColumn("base", strength * prior_fraction)
            .groupBy(key, rate, "multiple", strength)
            .agg(log_likelihood.alias("log_likelihood"))
            .groupBy(key, rate)
            .agg(F.max(F.struct("log_likelihood", strength)).alias("best"))
            .select(key, rate, "best.strength", "best.log_likelihood")
        )
    return group_stats.join(best_fit.drop("global_ctr"), key, "left")


def _log_pochhammer(base: Column, count: Column) -> Column:
    return log_gamma(base + count) - log_gamma(base)
