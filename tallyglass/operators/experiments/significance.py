"""Two-sample significance tests, with any number of tests computed in one aggregation.

Samples are rows with a ``value`` and the flags ``in_control`` and ``in_treatment``. There is one
test per combination of the key columns. Null values are ignored, and undefined results are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.distributions import (
    doubled_normal_tail,
    student_two_sided_tail,
)
from tallyglass.operators.ranking import exclusive_running_sum, value_range

WELCH_COLUMNS = (
    "n_control",
    "n_treatment",
    "mean_control",
    "mean_treatment",
    "t_stat",
    "df",
    "p_value",
)
_SIDES = ("control", "treatment")


def moments(value: str, weight: str | None = None) -> Column:
    """Aggregate a SQL expression into an ``(n, mean, variance)`` struct.

    If given, ``weight`` names a column of frequency weights.
    """
    if weight is None:
        n = f"count({value})"
        mean = f"avg({value})"
        variance = f"var_samp({value})"
    else:
        value = f"if({weight} > 0, double({value}), null)"
        n = f"sum(if({value} IS NULL, 0, {weight}))"
        total = f"sum({weight} * {value})"
        mean = f"try_divide({total}, {n})"
        sum_of_squares = f"abs(sum({weight} * {value} * {value}) - {total} * {mean})"
        variance = f"try_divide({sum_of_squares}, {n} - 1)"
    # Merging partial aggregates can give a constant sample a tiny nonzero variance, inflating the t-statistic.
    variance = f"if({n} > 1 AND min({value}) = max({value}), 0, {variance})"
    return F.expr(f"struct({n} AS n, {mean} AS mean, {variance} AS variance)")


def compute_side_moments(
    samples: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the ``moments`` of each test's samples as the columns ``control`` and ``treatment``."""
    moment_aggs = [
        moments(f"if(in_{side}, value, null)", weight).alias(side) for side in _SIDES
    ]
    return samples.groupBy(*keys).agg(*moment_aggs)


def with_welch(moments_df: DataFrame) -> DataFrame:
    """Add Welch's two-sided t-test (1947) of ``control`` minus ``treatment``, computed from their moments."""
    squared_errors = {side: f"try_divide({side}.variance, {side}.n)" for side in _SIDES}
    diff_variance = " + ".join(squared_errors.values())
    dof_denominator = " + ".join(
        f"try_divide(pow({squared_errors[side]}, 2), {side}.n - 1)" for side in _SIDES
    )
    stats_df = moments_df.selectExpr(
        "*",
        *[
            f"{side}.{field} AS {field}_{side}"
            for field in ("n", "mean")
            for side in _SIDES
        ],
        f"try_divide(control.mean - treatment.mean, sqrt({diff_variance})) AS t_stat",
        f"try_divide(pow({diff_variance}, 2), {dof_denominator}) AS df",
    )
    return stats_df.withColumn(
        "p_value", student_two_sided_tail(F.col("t_stat"), F.col("df"))
    )


def welch_test(
    samples: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    return with_welch(compute_side_moments(samples, keys, weight)).select(
        *keys, *WELCH_COLUMNS
    )


def compute_rank_sums(
    samples: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute sample sizes, the control's exact ``u_stat``, and the tie correction ``ties`` (sum of ``c^3 - c``).

    U counts the pairs in which the control value is greater, with ties counted as half. To avoid
    a cross join or a single-task sort, rows are first aggregated by value. Pairs are then counted
    within each value range, and finally across ranges using only the range totals.
    """
    weight_col = F.lit(1) if weight is None else F.col(weight)
    size_aggs = [
        F.sum(F.when(F.col(f"in_{s}"), weight_col).otherwise(0)).alias(f"n_{s}")
        for s in _SIDES
    ]
    total_aggs = [
        F.sum(name).alias(name)
        for name in ("n_control", "n_treatment", "n_distinct", "ties")
    ]
    n_control = F.col("n_control").cast("double")
    n_treatment = F.col("n_treatment")
    n_tied = n_control + n_treatment

    value_counts = (
        samples.filter(F.col("value").isNotNull())
        .groupBy(*keys, value_range(F.col("value")).alias("range"), "value")
        .agg(*size_aggs)
        .withColumns(
            {
                "n_distinct": F.lit(1),
                "ties": n_tied * n_tied * n_tied - n_tied,
                "u_stat": n_control * n_treatment / 2,
            }
        )
    )

    def merge_rank_sums(
        order_col: str, df: DataFrame, partition_cols: list[str]
    ) -> DataFrame:
        partial_u = F.col("u_stat") + n_control * exclusive_running_sum(
            n_treatment, partition_cols, [order_col]
        )
        grouped = df.withColumn("u_stat", partial_u).groupBy(*partition_cols)
        return grouped.agg(*total_aggs, F.sum("u_stat").alias("u_stat"))

    tests = merge_rank_sums(
        "range", merge_rank_sums("value", value_counts, [*keys, "range"]), list(keys)
    )
    return tests.withColumn(
        "u_stat", F.when(n_control * n_treatment > 0, F.col("u_stat"))
    )


def probability_of_superiority() -> Column:
    """Return P(treatment > control), with ties counted as half, from the output of ``compute_rank_sums``."""
    return 1 - F.try_divide(
        "u_stat", F.col("n_control").cast("double") * F.col("n_treatment")
    )


def mann_whitney_test(
    samples: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Run the two-sided Mann-Whitney U test (1947).

    Uses the normal approximation with tie and continuity corrections. A test with no values produces no row.
    """
    n1 = F.col("n_control").cast("double")
    n2 = F.col("n_treatment").cast("double")
    n = n1 + n2
    variance = n1 * n2 / 12 * (n + 1 - F.try_divide("ties", n * (n - 1)))
    z = F.try_divide(F.abs(F.col("u_stat") - n1 * n2 / 2) - 0.5, F.sqrt(variance))
    return (
        compute_rank_sums(samples, keys, weight)
        .withColumn("z", F.when(F.col("n_distinct") > 1, z))
        .select(*keys, "n_control", "n_treatment", "u_stat", "z")
        .withColumn("p_value", doubled_normal_tail(F.col("z")))
    )
