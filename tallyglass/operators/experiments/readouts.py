"""Experiment readouts: summary statistics and significance tests, computed for many experiments at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.functions.distributions import chi_square_tail
from tallyglass.operators.experiments.significance import (
    mann_whitney_test,
    moments,
    compute_rank_sums,
    probability_of_superiority,
    welch_test,
)
from tallyglass.operators.experiments.transforms import BUCKETED, to_samples, with_rates
from tallyglass.operators.experiments.units import (
    ARM,
    CTR,
    SIDES,
    Experiments,
    aggregate_units,
)
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.metrics.slices import LEVEL, Slice, explode_slices
from tallyglass.session import materialize

RATIO_TRANSFORMATIONS = ("raw", "smoothed", BUCKETED)
ALL_TRANSFORMATIONS = (*RATIO_TRANSFORMATIONS, "linearized")


def summarize_arms(experiments: Experiments, units: DataFrame) -> DataFrame:
    """Compute the size, totals, mean user CTR and global CTR for control, treatment and both pooled."""
    arm_conditions = {
        "control": F.col("in_control"),
        "treatment": F.col("in_treatment"),
        "pooled": F.lit(True),
    }
    flags = [condition.alias(arm) for arm, condition in arm_conditions.items()]
    ctr_moments = moments("ctr")
    summary = (
        units.unpivot(["experiment_id", *CTR.columns], flags, "arm", "is_member")
        .filter("is_member")
        .withColumn("ctr", CTR.per_unit())
        .groupBy("experiment_id", "arm")
        .agg(
            F.count("*").alias("n_units"),
            ctr_moments.n.alias("n_rated"),
            *CTR.totals(),
            ctr_moments.mean.alias("mean_ctr"),
            ctr_moments.variance.alias("var_ctr"),
            CTR.overall().alias("global_ctr"),
        )
    )
    return experiments.complete(summary, _explode_literals("arm", arm_conditions))


def run_tests(
    experiments: Experiments,
    units_with_rates: DataFrame,
    welch_on: Sequence[str] = ALL_TRANSFORMATIONS,
    mann_whitney_on: Sequence[str] = RATIO_TRANSFORMATIONS,
) -> DataFrame:
    """Run significance tests on ``with_rates`` output, returning one row per experiment, transformation and test."""
    keys = ["experiment_id", "transformation"]

    def format_results(
        results: DataFrame, test: str, statistic_column: str
    ) -> DataFrame:
        labelled = results.withColumns(
            {"test": F.lit(test), "statistic": F.col(statistic_column)}
        )
        return labelled.select(
            *keys, "test", "n_control", "n_treatment", "statistic", "p_value"
        )

    welch = welch_test(to_samples(units_with_rates, welch_on), keys)
    mann_whitney = mann_whitney_test(
        to_samples(units_with_rates, mann_whitney_on), keys
    )
    results = format_results(welch, "welch", "t_stat").unionByName(
        format_results(mann_whitney, "mann_whitney", "u_stat")
    )
    combinations = [
        F.struct(F.lit(name).alias("transformation"), F.lit(test).alias("test"))
        for test, transformations in (
            ("welch", welch_on),
            ("mann_whitney", mann_whitney_on),
        )
        for name in transformations
    ]
    return experiments.complete(results, F.inline(F.array(*combinations)))


def welch_by_transformation(
    experiments: Experiments,
    units_with_rates: DataFrame,
    transformations: Sequence[str],
) -> DataFrame:
    """Return the full Welch's t-test results for each transformation, with the experiment's ``pooled_ctr``."""
    test_results = welch_test(
        to_samples(units_with_rates, transformations),
        ["experiment_id", "transformation"],
    )
    pooled = units_with_rates.groupBy("experiment_id").agg(
        CTR.overall().alias("pooled_ctr")
    )
    results = pooled.join(test_results, "experiment_id")
    return experiments.complete(
        results, _explode_literals("transformation", transformations)
    )


def compute_smoothed_superiority(
    experiments: Experiments, units: DataFrame
) -> DataFrame:
    """Compute the probability that a treatment user's smoothed CTR exceeds a control user's."""
    samples = to_samples(with_rates(units, experiments.max_arms), ["smoothed"])
    superiority = compute_rank_sums(samples, ["experiment_id"]).select(
        "experiment_id",
        "n_control",
        "n_treatment",
        probability_of_superiority().alias("superiority"),
    )
    return experiments.complete(superiority)


def welch_by_level(
    experiments: Experiments, activity: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Run Welch's t-test on user CTR for each slice level, using only that level's events."""
    units = aggregate_units(
        explode_slices(experiments.enrol(activity), slices), *ARM, *LEVEL
    )
    return welch_test(
        units.withColumn("value", CTR.per_unit()), ["experiment_id", *LEVEL]
    )


def cumulative_welch_by_date(
    experiments: Experiments, activity: DataFrame
) -> DataFrame:
    """Run Welch's t-test on cumulative user CTR as of the end of each date on which the experiment had events.

    A unit's CTR is valid from one active date until its next. Units with the same value and
    validity interval are aggregated before the intervals are exploded into dates.
    """
    unit_window = Window.partitionBy("user_id", *ARM).orderBy("since")
    cumulative_ctr = F.try_divide(
        *[F.sum(column).over(unit_window) for column in CTR.columns]
    )
    intervals = materialize(
        aggregate_units(experiments.enrol(activity), *ARM, event_date().alias("since"))
        .select(
            *ARM,
            "since",
            F.lead("since").over(unit_window).alias("next"),
            cumulative_ctr.alias("value"),
        )
        .groupBy(*ARM, "since", "next", "value")
        .agg(F.count("*").alias("n_units"))
    )
    dates = intervals.groupBy("experiment_id").agg(
        F.collect_set("since").alias("dates")
    )
    dates = broadcast_if_small(dates, experiments.count * experiments.period.n_dates)
    day = F.col("event_date")
    samples = (
        intervals.join(dates, "experiment_id")
        .withColumn("event_date", F.explode("dates"))
        .filter(
            (day >= F.col("since")) & (F.col("next").isNull() | (day < F.col("next")))
        )
    )
    return welch_test(samples, ["experiment_id", "event_date"], weight="n_units")


def daily_welch(activity: DataFrame, groups: tuple[int, int]) -> DataFrame:
    """Run Welch's t-test on user CTR between the (control, treatment) groups per date, using only that date's events."""
    side_flags = {
        side: F.col("exp_group") == group
        for side, group in zip(SIDES, groups, strict=True)
    }
    units = aggregate_units(
        activity.filter(F.col("exp_group").isin(*groups)), event_date(), "exp_group"
    )
    return welch_test(
        units.withColumns({**side_flags, "value": CTR.per_unit()}), ["event_date"]
    )


def check_sample_ratio_mismatch(
    experiments: Experiments, activity: DataFrame
) -> DataFrame:
    """Count users seen in one group or in both, and run a chi-square test for an even split of single-group users."""
    users = (
        experiments.enrol(activity)
        .groupBy("experiment_id", "user_id")
        .agg(
            *[F.bool_or(side).alias(side) for side in SIDES],
            F.count("*").alias("n_rows"),
        )
    )
    in_control, in_treatment = map(F.col, SIDES)
    counts = users.groupBy("experiment_id").agg(
        F.count_if(in_control & ~in_treatment).alias("n_control"),
        F.count_if(in_treatment & ~in_control).alias("n_treatment"),
        F.count_if(in_control & in_treatment).alias("n_both"),
        F.sum(F.when(in_control & in_treatment, F.col("n_rows"))).alias("rows_of_both"),
    )
    n1, n2 = F.col("n_control"), F.col("n_treatment")
    return (
        experiments.complete(counts)
        .withColumn("chi_square", F.try_divide((n1 - n2) ** 2, n1 + n2))
        .withColumn("p_value", chi_square_tail(F.col("chi_square")))
    )


def messenger_guardrail(
    experiments: Experiments, feed_activity: DataFrame, message_activity: DataFrame
) -> DataFrame:
    """Run Welch's t-tests on the number of messages each user sent during the experiment, and whether they sent any."""
    unit_keys = [*ARM, "user_id"]
    units = (
        experiments.enrol(feed_activity)
        .select(*unit_keys, "first_date", "last_date")
        .distinct()
    )
    daily_messages = message_activity.groupBy(
        F.col("user_id").alias("sender"), event_date()
    ).agg(F.sum("messages").alias("messages"))
    in_period = F.col("event_date").between(F.col("first_date"), F.col("last_date"))
    n_messages = F.coalesce(F.sum("messages"), F.lit(0))
    metrics = {"messages": n_messages, "is_sender": (n_messages > 0).cast("long")}
    samples = (
        units.join(
            daily_messages, (F.col("user_id") == F.col("sender")) & in_period, "left"
        )
        .groupBy(*unit_keys)
        .agg(*[value.alias(metric) for metric, value in metrics.items()])
        .unpivot(list(ARM), list(metrics), "metric", "value")
    )
    test_results = welch_test(samples, ["experiment_id", "metric"])
    return experiments.complete(test_results, _explode_literals("metric", metrics))


def _explode_literals(column: str, values: Sequence[str]) -> Column:
    return F.explode(F.lit(list(values))).alias(column)
