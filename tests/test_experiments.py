import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyglass.jobs import experiments as jobs
from tallyglass.operators.experiments import resampling
from tallyglass.operators.experiments.outliers import trim_outliers
from tallyglass.operators.experiments.prior import fit_smoothing_strength
from tallyglass.operators.experiments.significance import (
    mann_whitney_test,
    compute_rank_sums,
    welch_test,
)
from tallyglass.operators.experiments.transforms import with_smoothed_ratio
from tallyglass.operators.experiments.units import CTR, Ratio, aggregate_cells
from tallyglass.plans import experiments as queries
from tallyglass.plans.experiments_sql import AA_WEEK_UNITS, ALL_TIME_UNITS, USER_CTR
from tallyglass.plans.scenario import (
    AA_GROUPS,
    AA_WEEK,
    MAIN_PAIR,
    TEST_PAIRS,
    TEST_WEEK,
)
from tallyglass.session import create_local_df
from tallyglass.sources.warehouse import Warehouse
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import read_stored_rows


def make_samples_df(spark, control, treatment):
    rows = [(1, True, False, value) for value in control] + [
        (1, False, True, value) for value in treatment
    ]
    return create_local_df(
        spark, rows, "test int, in_control boolean, in_treatment boolean, value double"
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def units(spark):
    """Return two groups of 1,500 synthetic users drawn from the same population."""
    rng = np.random.default_rng(3)
    views = rng.integers(1, 25, 3000)
    likes = rng.binomial(views, rng.beta(4, 16, 3000))
    rows = [
        (user_id % 2, user_id, likes[user_id], views[user_id])
        for user_id in range(3000)
    ]
    df = create_local_df(
        spark, rows, "exp_group int, user_id bigint, likes bigint, views bigint"
    )
    return df.withColumn("ctr", CTR.per_unit())


def test_welch_and_mann_whitney_match_hand_computed_values(spark):
    samples = make_samples_df(spark, [0.1, 0.2, 0.3, 0.4, None], [0.3, 0.4, 0.5, 0.6])
    welch = welch_test(samples, ["test"]).first()
    mann_whitney = mann_whitney_test(samples, ["test"]).first()
    assert welch[1:] == pytest.approx(
        (4, 4, 0.25, 0.45, -2.190890, 6, 0.070988), abs=1e-6
    )
    assert mann_whitney[1:] == pytest.approx((4, 4, 2, 1.606959, 0.108063), abs=1e-6)


@pytest.mark.parametrize("weight", [None, "test"])
def test_welch_is_undefined_for_two_constant_samples(spark, weight):
    result = welch_test(
        make_samples_df(spark, [0.1] * 101, [1 / 3] * 47).repartition(7), [], weight
    ).first()
    assert (result.t_stat, result.df, result.p_value) == (None, None, None)


def test_u_statistic_matches_pairwise_count_across_value_ranges(spark):
    rng = random.Random(5)
    pool = [
        0.0,
        -0.0,
        1e300,
        -1e-300,
        *(rng.gauss(0, scale) for scale in (1e-4, 1, 1e6) for _ in range(40)),
    ]
    control = rng.choices(pool, k=300)
    treatment = rng.choices(pool, k=200)
    expected = sum((a > b) + (a == b) / 2 for a in control for b in treatment)
    assert (
        compute_rank_sums(make_samples_df(spark, control, treatment), ["test"])
        .first()
        .u_stat
        == expected
    )


def test_smoothed_ratio_supports_custom_columns(spark):
    shops = create_local_df(
        spark, [("a", 1, 10), ("a", 13, 40)], "shop string, orders int, visits int"
    )
    smoothed = with_smoothed_ratio(shops, ["shop"], ratio=Ratio("orders", "visits"))
    assert rows_of(smoothed)[0][-2:] == pytest.approx((0.28, 0.16))


@pytest.mark.parametrize(
    "resample",
    [
        lambda units, seed: resampling.Population(units, seed).draw(3, 20),
        lambda units, seed: resampling.calibrate_transformations(units, 500, seed),
        lambda units, seed: resampling.bootstrap_replicates(
            aggregate_cells(units, ["exp_group"]), ["exp_group"], 50, seed
        ),
    ],
    ids=["draws", "splits", "bootstrap"],
)
def test_resampling_depends_on_seed_not_row_order_or_partitioning(units, resample):
    baseline = resample(units, 0).toArrow()
    assert_tables_equal(
        resample(units.orderBy(F.desc("views")).repartition(7), 0), baseline
    )
    assert rows_of(resample(units, 1)) != rows_of(baseline)


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_unit_resample_matches_population_distribution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    population = run_sql(AA_WEEK_UNITS, data_dir).to_pandas().dropna()
    sample = to_pandas(queries.unit_resample(spark, data_dir))
    assert (
        len(sample)
        == len(sample.merge(population))
        == 500 * population.exp_group.nunique()
    )
    for group, group_units in population.groupby("exp_group"):
        group_sample = sample[sample.exp_group == group]
        assert sorted(group_sample.draw) == list(range(1, 501))
        for column in ("ctr", "views", "user_id"):
            for cutoff in set(group_units[column]):
                assert (
                    abs(
                        (group_sample[column] <= cutoff).mean()
                        - (group_units[column] <= cutoff).mean()
                    )
                    < 0.1
                )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_aa_sample_moments_match_independent_sampling(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    population = run_sql(AA_WEEK_UNITS, data_dir).to_pandas().dropna()
    results = to_pandas(queries.aa_pvalues(spark, data_dir))
    assert sorted(results.iteration) == list(range(1, 10_001))
    for group, means in zip(AA_GROUPS, (results.mean_a, results.mean_b), strict=True):
        ctr = population.ctr[population.exp_group == group].to_numpy()
        assert means.mean() == pytest.approx(
            ctr.mean(), abs=5 * math.sqrt(ctr.var() / 5e6)
        )
        assert means.var() == pytest.approx(ctr.var() / 500, rel=0.08)
    assert abs(results.mean_a.corr(results.mean_b)) < 0.05
    std_error = np.sqrt((results.var_a + results.var_b) / 500)
    np.testing.assert_allclose(
        results.t_stat, (results.mean_a - results.mean_b) / std_error
    )


def test_false_positive_rate_is_five_percent_for_identical_groups(units):
    identical_groups = units.withColumn("exp_group", F.explode(F.lit([0, 1])))
    results = resampling.Population(identical_groups).test_samples(
        (0, 1), n_iterations=4000, sample_size=100
    )
    assert results.agg(resampling.count_rejections()).first()[0] == pytest.approx(
        200, abs=55
    )


def test_calibration_matches_per_unit_random_assignment(units):
    likes, views = to_pandas(units)[["likes", "views"]].to_numpy().T
    rng = np.random.default_rng(0)
    expected = dict.fromkeys(["raw", "smoothed", "linearized"], 0)
    for _ in range(4000):
        in_group_a = rng.random(len(likes)) < 0.5
        prior = np.where(
            in_group_a,
            *(
                likes[mask].sum() / views[mask].sum()
                for mask in (in_group_a, ~in_group_a)
            ),
        )
        values = (
            likes / views,
            (likes + 5 * prior) / (views + 5),
            likes - likes.sum() / views.sum() * views,
        )
        for name, x in zip(expected, values, strict=True):
            std_error = math.sqrt(
                sum(
                    x[mask].var(ddof=1) / mask.sum()
                    for mask in (in_group_a, ~in_group_a)
                )
            )
            expected[name] += (
                abs(x[in_group_a].mean() - x[~in_group_a].mean()) / std_error > 1.9608
            ) / 4
    for name, n_units, rejections in resampling.calibrate_transformations(
        units
    ).collect():
        assert n_units == 3000
        assert rejections == pytest.approx(
            expected[name], abs=4 * math.sqrt(expected[name])
        )


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir"])
def test_bootstrap_totals_match_poisson_weight_moments(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    population = run_sql(USER_CTR, data_dir).to_pandas()
    replicates = to_pandas(queries.poisson_bootstrap(spark, data_dir))
    for group in MAIN_PAIR:
        group_units, group_reps = (
            pdf[pdf.exp_group == group] for pdf in (population, replicates)
        )
        assert sorted(group_reps.replicate) == list(range(1, 2001))
        np.testing.assert_allclose(
            group_reps.ctr, group_reps.weighted_likes / group_reps.weighted_views
        )
        for columns in (["likes"], ["views"], ["likes", "views"]):
            counts = group_units[columns].sum(axis=1)
            totals = group_reps[[f"weighted_{c}" for c in columns]].sum(axis=1)
            assert totals.mean() == pytest.approx(
                counts.sum(), abs=5 * math.sqrt(counts @ counts / 2000)
            )
            assert totals.var() == pytest.approx(counts @ counts, rel=0.2)


def test_bootstrap_interval_matches_per_unit_weighting(spark, larger_dir, store):
    population = run_sql(USER_CTR, larger_dir).to_pandas()
    rng = np.random.default_rng(0)

    def bootstrap_ctrs(group):
        counts = population[population.exp_group == group][
            ["likes", "views"]
        ].to_numpy()
        weights = np.vstack(
            [np.ones(len(counts)), rng.poisson(1, (20_000, len(counts)))]
        )
        return np.divide(*(weights @ counts).T)

    for row in jobs.run_bootstrap(
        Warehouse(spark, larger_dir), store, TEST_WEEK, TEST_PAIRS
    ).collect():
        observed, *simulated = bootstrap_ctrs(row.treatment_group) - bootstrap_ctrs(
            row.control_group
        )
        assert row.observed_diff == pytest.approx(observed)
        low, median, high = (
            np.mean(np.array(simulated) <= quantile) for quantile in row[-3:]
        )
        assert (low, high) == pytest.approx((0.025, 0.975), abs=0.015) and abs(
            median - 0.5
        ) < 0.05
    assert len(read_stored_rows(store, "bootstrap_differences")) == 2 * 2000


def test_resampling_queries_handle_empty_input(spark, empty_dir):
    assert rows_of(queries.aa_test_job(spark, empty_dir)) == [(0, 0, None)]
    assert [
        row[1:] for row in rows_of(queries.aa_method_calibration(spark, empty_dir))
    ] == [(0, 0)] * 3
    assert [
        row[2:] for row in rows_of(queries.bootstrap_difference(spark, empty_dir))
    ] == [(None,) * 4] * 2
    assert queries.aa_pvalues(spark, empty_dir).count() == 0
    assert queries.poisson_bootstrap(spark, empty_dir).count() == 0


def test_aa_job_writes_p_values_and_histogram(awkward, store):
    summary = jobs.run_aa_test(
        awkward, store, AA_WEEK, AA_GROUPS, n_iterations=200, sample_size=10
    ).first()
    p_values = [row["p_value"] for row in read_stored_rows(store, "aa_pvalues")]
    assert (
        len(p_values)
        == sum(row["n_units"] for row in read_stored_rows(store, "aa_histogram"))
        == 200
    )
    assert summary.false_positive_pct == sum(p <= 0.05 for p in p_values) / 2
    assert jobs.run_aa_test(awkward, store, AA_WEEK, (2, 99), 200, 10).first() == (
        summary.n_a,
        0,
        None,
    )


def test_ab_job_writes_intermediate_tables(awkward, store):
    jobs.run_ab_test(awkward, store, TEST_WEEK, MAIN_PAIR, n_replicates=40)
    units, groups = (
        pd.DataFrame(read_stored_rows(store, table))
        for table in ("ab_units", "ab_groups")
    )
    control_mean = units.raw_ctr[units.exp_group == 1].mean()
    assert groups.set_index("arm").mean_ctr["control"] == pytest.approx(control_mean)

    ctr = (
        pd.DataFrame(read_stored_rows(store, "ab_bootstrap"))
        .pivot(index="replicate", columns="exp_group")
        .ctr
    )
    differences = pd.DataFrame(
        read_stored_rows(store, "ab_bootstrap_differences")
    ).sort_values("replicate")
    np.testing.assert_allclose(differences.difference, ctr[2] - ctr[1])

    unit_counts = (
        pd.DataFrame(read_stored_rows(store, "ab_histograms"))
        .groupby("transformation")
        .n_units.sum()
    )
    assert unit_counts.to_dict() == {
        "raw": units.raw_ctr.count(),
        "smoothed": len(units),
        "bootstrap": 80,
    }


def test_linearized_job_writes_values_that_sum_to_zero(awkward, store):
    jobs.run_linearized_test(awkward, store, TEST_WEEK, TEST_PAIRS)
    units = pd.DataFrame(read_stored_rows(store, "linearized_units"))
    assert list(
        units.groupby("control_group").linearized_pooled.sum()
    ) == pytest.approx([0, 0], abs=1e-9)
    histograms = {
        (row["transformation"], row["exp_group"])
        for row in read_stored_rows(store, "linearized_histograms")
    }
    assert len(histograms) == 2 * 4


def expected_trim_passes(views: np.ndarray) -> np.ndarray:
    removed_in_round = np.zeros(len(views), int)
    while not removed_in_round.all():
        q25, q75 = np.quantile(views[removed_in_round == 0], [0.25, 0.75])
        is_outlier = (removed_in_round == 0) & (
            np.abs(views - (q25 + q75) / 2) > 4 * (q75 - q25)
        )
        if not is_outlier.any():
            break
        removed_in_round[is_outlier] = removed_in_round.max() + 1
    return removed_in_round


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_outlier_trim_matches_brute_force(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result = queries.experiment_outlier_trim(spark, data_dir)
    assert_tables_equal(
        result.drop("removed_in_round"), run_sql(USER_CTR, data_dir).drop("ctr")
    )
    trimmed = to_pandas(result)
    assert list(trimmed.removed_in_round.fillna(0)) == list(
        expected_trim_passes(trimmed.views.to_numpy())
    )


def test_outlier_trim_iterates_until_convergence(spark):
    views = [(10**9 + sign * int(1.6**n),) for n in range(35) for sign in (-1, 1, 1)]
    trimmed = to_pandas(
        trim_outliers(create_local_df(spark, views, "views bigint"), "views")
    )
    assert list(trimmed.removed_in_round.fillna(0)) == list(
        expected_trim_passes(trimmed.views.to_numpy())
    )
    assert trimmed.removed_in_round.max() > 2


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_fitted_strength_maximizes_likelihood(request, spark, tables):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(group_units, strength):
        a = strength * group_units.likes.sum() / group_units.views.sum()
        counts = zip(group_units.likes, group_units.views, strict=True)
        return sum(
            log_beta(k + a, n - k + strength - a) - log_beta(a, strength - a)
            for k, n in counts
        )

    data_dir = request.getfixturevalue(tables)
    valid_units = (
        run_sql(USER_CTR, data_dir).to_pandas().query("0 < views and likes <= views")
    )
    fits = {
        row.exp_group: row
        for row in queries.smoothing_prior_fit(spark, data_dir).collect()
    }
    assert {
        group: fit.n_units for group, fit in fits.items()
    } == valid_units.exp_group.value_counts().to_dict()
    for group, group_units in valid_units.groupby("exp_group"):
        fit = fits[group]
        assert fit.log_likelihood == pytest.approx(
            log_likelihood(group_units, fit.strength), rel=1e-9
        )
        candidates = np.clip(
            [*np.logspace(-1, 4, 60), fit.strength * 0.999, fit.strength * 1.001],
            0.1,
            1e4,
        )
        assert 0.1 <= fit.strength <= 1e4
        assert (
            fit.log_likelihood
            >= max(log_likelihood(group_units, candidate) for candidate in candidates)
            - 1e-7
        )


def test_fitted_strength_is_bounded_and_null_when_rate_is_0_or_1(spark):
    counts = {
        "alike": [(5, 10)] * 9,
        "opposed": [(0, 10), (10, 10)],
        "never": [(0, 3)],
        "always": [(3, 3)],
    }
    rows = [
        (group, *unit) for group, group_units in counts.items() for unit in group_units
    ]
    fits = fit_smoothing_strength(
        create_local_df(spark, rows, "kind string, likes int, views int"), "kind"
    )
    expected = {"alike": 10_000, "opposed": 0.1, "never": None, "always": None}
    assert {row.kind: row.strength for row in fits.collect()} == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["larger_dir", "awkward_dir", "empty_dir"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    samples = (
        run_sql(ALL_TIME_UNITS, data_dir)
        .to_pandas()
        .melt(["exp_group", "user_id"])
        .dropna()
    )
    by_group = samples.groupby(["exp_group", "variable"]).value
    estimates = queries.approx_unit_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * by_group.ngroups
    for group, metric, pct, n_values, estimate in estimates:
        values = by_group.get_group((group, metric))
        assert n_values == len(values) and (values == estimate).any()
        assert (
            100 * (values < estimate).mean() - 0.1
            <= pct
            <= 100 * (values <= estimate).mean() + 0.1
        )
