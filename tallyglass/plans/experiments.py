"""A/A and A/B analysis queries for the test-week groups and the registered experiments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyglass.jobs import experiments as jobs
from tallyglass.jobs.end_to_end import analyse_feed_export
from tallyglass.operators.experiments import (
    pairwise,
    readouts,
    resampling,
    sensitivity,
    transforms,
)
from tallyglass.operators.experiments.distribution import (
    estimate_percentiles,
    histogram,
)
from tallyglass.operators.experiments.outliers import trim_outliers
from tallyglass.operators.experiments.prior import fit_smoothing_strength
from tallyglass.operators.experiments.units import (
    ARM,
    CTR,
    Experiments,
    aggregate_group_units,
    aggregate_cells,
)
from tallyglass.operators.metrics.slices import CITY, OS
from tallyglass.periods import DAY
from tallyglass.plans.scenario import (
    AA_GROUPS,
    AA_WEEK,
    EXPORT_DATES,
    MAIN_PAIR,
    TEST_GROUPS,
    TEST_PAIRS,
    TEST_WEEK,
)
from tallyglass.session import materialize
from tallyglass.sources.schemas import EXPERIMENTS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse


def aa_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/A test to estimate the false positive rate by resampling two untreated groups."""
    return jobs.run_aa_test(
        Warehouse(spark, data_dir), Store.scratch(spark), AA_WEEK, AA_GROUPS
    )


def ab_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/B analysis with Welch and Mann-Whitney tests on raw, smoothed and bucketed CTR."""
    return jobs.run_ab_test(
        Warehouse(spark, data_dir), Store.scratch(spark), TEST_WEEK, MAIN_PAIR
    )


def linearized_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch tests on raw CTR and linearized likes for both group pairs."""
    warehouse = Warehouse(spark, data_dir)
    return jobs.run_linearized_test(
        warehouse, Store.scratch(spark), TEST_WEEK, TEST_PAIRS
    )


def ratio_bootstrap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each registered experiment's effect on minutes per feed session, with a bootstrap interval."""
    return jobs.bootstrap_session_ratio(
        Warehouse(spark, data_dir), Store.scratch(spark)
    )


def bootstrap_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect on global CTR for both group pairs, with bootstrap intervals."""
    warehouse = Warehouse(spark, data_dir)
    return jobs.run_bootstrap(warehouse, Store.scratch(spark), TEST_WEEK, TEST_PAIRS)


def bootstrap_difference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of 2,000 bootstrapped effects on global CTR per registered experiment."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    cells = aggregate_cells(experiments.units(activity), ARM)
    bins = resampling.difference_histogram(
        resampling.compute_replicate_differences(resampling.bootstrap_replicates(cells))
    )
    return bins.join(
        resampling.compute_observed_effect(cells).dropna(), "experiment_id"
    ).select(
        "experiment_id", "bin", "observed_diff", "lo", "hi", "n_valid", "n_replicates"
    )


def experiment_sizing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum detectable effect on CTR for 1- to 14-day tests from pre-experiment data."""
    return jobs.size_experiment(
        Warehouse(spark, data_dir), Store.scratch(spark), AA_WEEK.last_date
    )


def experiment_variance_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Welch test on user CTR per registered experiment, CUPED-adjusted using the preceding week."""
    warehouse = Warehouse(spark, data_dir)
    experiments = Experiments.from_table(warehouse.table(EXPERIMENTS))
    period = experiments.period.reaching_back(sensitivity.HISTORY_DAYS * DAY)
    return sensitivity.welch_with_cuped(experiments, warehouse.feed_activity(period))


def plain_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feed report and an A/B analysis from the five-column text export, returning both by date."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.scratch(spark)
    return analyse_feed_export(
        warehouse, store, EXPORT_DATES.end, EXPORT_DATES, MAIN_PAIR
    )


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, views and CTR per group and user for the test week."""
    return _load_test_week_units(spark, data_dir, TEST_GROUPS)


def smoothed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each user's CTR towards the group CTR to reduce noise from users with few views."""
    units = user_ctr(spark, data_dir).drop("ctr")
    return transforms.with_smoothed_ratio(
        units, ["exp_group"], max_groups=len(TEST_GROUPS)
    )


def bucketed_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash users into 50 buckets and compute CTR per group and bucket."""
    return transforms.aggregate_user_buckets(user_ctr(spark, data_dir), ["exp_group"])


def metric_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of raw CTR, smoothed CTR and linearized likes, using the same bins for both groups."""
    experiment = Experiments.of_pairs(spark, [MAIN_PAIR], TEST_WEEK)
    units = experiment.units(Warehouse(spark, data_dir).feed_activity(TEST_WEEK))
    transformations = transforms.UNIT_TRANSFORMATIONS
    samples = transforms.to_samples(
        transforms.with_rates(units, experiment.max_arms), transformations
    )
    return histogram(
        samples, ["transformation"], ["exp_group"], max_charts=len(transformations)
    )


def welch_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Welch tests between groups on per-user likes, views and CTR."""
    units = _load_test_week_units(spark, data_dir)
    return pairwise.welch_between_groups(units, ["likes", "views", "ctr"])


def mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Mann-Whitney tests between groups on per-user views and CTR."""
    return pairwise.mann_whitney_between_groups(
        _load_test_week_units(spark, data_dir), ["views", "ctr"]
    )


def experiment_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Welch test on the second group pair for each operating system and each city."""
    experiment = Experiments.of_pairs(spark, [TEST_PAIRS[1]], TEST_WEEK)
    activity = Warehouse(spark, data_dir).feed_activity(TEST_WEEK)
    return readouts.welch_by_level(experiment, activity, [OS, CITY]).drop(
        "experiment_id"
    )


def poisson_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 2,000 Poisson bootstrap replicates of global CTR for control and treatment."""
    cells = aggregate_cells(
        _load_test_week_units(spark, data_dir, MAIN_PAIR), ["exp_group"]
    )
    return resampling.bootstrap_replicates(cells, ["exp_group"])


def experiment_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all units, marking view-count outliers with the iteration in which they were trimmed."""
    return trim_outliers(user_ctr(spark, data_dir).drop("ctr"), "views")


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a smoothing strength per group as an alternative to the fixed default."""
    units = user_ctr(spark, data_dir)
    return fit_smoothing_strength(units, "exp_group", max_groups=len(TEST_GROUPS))


def approx_unit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of per-user likes, views and CTR by group over the full history."""
    units = aggregate_group_units(Warehouse(spark, data_dir).feed_activity())
    values = pairwise.unpivot_unit_metrics(units, ["likes", "views", "ctr"])
    return estimate_percentiles(values, ["exp_group", "metric"])


def unit_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 500 users per group, with replacement."""
    sample = resampling.Population(
        _load_aa_week_units(spark, data_dir, TEST_GROUPS)
    ).draw()
    return sample.select("exp_group", "draw", "user_id", *CTR.columns, "ctr")


def aa_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Welch test results for the 10,000 A/A resamples."""
    return resampling.Population(
        _load_aa_week_units(spark, data_dir, AA_GROUPS)
    ).test_samples(AA_GROUPS)


def aa_method_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives per transformation across 1,000 random splits of untreated users."""
    return resampling.calibrate_transformations(
        _load_aa_week_units(spark, data_dir, AA_GROUPS)
    )


def group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean user CTR and global CTR for each registered experiment, per arm and pooled."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    return readouts.summarize_arms(experiments, experiments.units(activity))


def linearized_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearize per-user likes against the pooled and control CTR of each registered experiment."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    units_with_rates = transforms.with_rates(
        experiments.units(activity), experiments.max_arms
    )
    return transforms.linearized_units(units_with_rates)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all seven significance tests for each registered experiment."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    units_with_rates = materialize(
        transforms.with_rates(experiments.units(activity), experiments.max_arms)
    )
    return readouts.run_tests(experiments, units_with_rates)


def approx_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment's probability of superiority on smoothed CTR per registered experiment."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    return readouts.compute_smoothed_superiority(
        experiments, experiments.units(activity)
    )


def experiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Welch test on cumulative user CTR for each day of each registered experiment."""
    return readouts.cumulative_welch_by_date(
        *_load_registered_experiments(spark, data_dir)
    )


def experiment_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each registered experiment for sample ratio mismatch and users present in both groups."""
    return readouts.check_sample_ratio_mismatch(
        *_load_registered_experiments(spark, data_dir)
    )


def experiment_messenger_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each registered experiment's effect on the messenger guardrail metrics."""
    experiments, activity = _load_registered_experiments(spark, data_dir)
    messages = Warehouse(spark, data_dir).message_activity(experiments.period)
    return readouts.messenger_guardrail(experiments, activity, messages)


def _load_test_week_units(
    spark: SparkSession, data_dir: str, groups: Sequence[int] | None = None
) -> DataFrame:
    return aggregate_group_units(
        Warehouse(spark, data_dir).feed_activity(TEST_WEEK), groups
    )


def _load_aa_week_units(
    spark: SparkSession, data_dir: str, groups: Sequence[int]
) -> DataFrame:
    units = aggregate_group_units(
        Warehouse(spark, data_dir).feed_activity(AA_WEEK), groups
    )
    return units.dropna(subset="ctr")


def _load_registered_experiments(
    spark: SparkSession, data_dir: str
) -> tuple[Experiments, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    experiments = Experiments.from_table(warehouse.table(EXPERIMENTS))
    return experiments, warehouse.feed_activity(experiments.period)
