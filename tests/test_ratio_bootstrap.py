import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.jobs.experiments import bootstrap_ratio, bootstrap_session_ratio
from tallyglass.operators.experiments.ratio_bootstrap import (
    select_ratio_terms,
    bootstrap_ratios,
)
from tallyglass.operators.experiments.units import Experiments, Ratio
from tallyglass.plans.experiments_sql import MINUTES_PER_SESSION
from tallyglass.plans.scenario import TEST_WEEK
from tallyglass.session import create_local_df
from tallyglass.sources.schemas import SchemaError
from tallyglass.sources.warehouse import Warehouse
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import snapshot_store, read_stored_rows

REVENUE_PER_HOUR = Ratio("revenue", "hours")


def create_units_df(spark, rows):
    unit_rows = [
        (1, group, user_id, *terms) for user_id, (group, *terms) in enumerate(rows)
    ]
    return create_local_df(
        spark,
        unit_rows,
        "experiment_id long, exp_group int, user_id long, revenue double, hours double",
    )


@pytest.fixture
def experiment(spark):
    return Experiments.of_pairs(spark, [(1, 2)], TEST_WEEK)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sessions_and_observed_ratios_match_sql(request, spark, store, tables):
    data_dir = request.getfixturevalue(tables)
    result = bootstrap_session_ratio(Warehouse(spark, data_dir), store).toArrow()
    expected = run_sql(MINUTES_PER_SESSION, data_dir)
    assert_tables_equal(result.select(expected.column_names), expected)
    assert result["diff_low"].is_null().equals(result["observed_diff"].is_null())


def test_confidence_interval_matches_numpy_bootstrap_and_is_deterministic(
    spark, experiment, store
):
    rng = np.random.default_rng(0)
    groups = [
        np.column_stack([rng.lognormal(1, 1, n) - 2, rng.exponential(1e-3, n)])
        for n in (150, 400)
    ]
    units_df = create_units_df(
        spark,
        [(n, *terms) for n, group in enumerate(groups, 1) for terms in group.tolist()],
    )
    [result] = bootstrap_ratio(
        experiment, units_df.coalesce(1), store, REVENUE_PER_HOUR
    ).collect()
    assert result[1:5] == pytest.approx(
        (150, 400, *(np.divide(*group.sum(axis=0)) for group in groups)), rel=1e-13
    )

    control, treatment = (
        np.divide(*(rng.poisson(1, (40_000, len(group))) @ group).T) for group in groups
    )
    quantile_levels = [
        (treatment - control < quantile).mean() for quantile in result[-3:]
    ]
    assert (
        abs(np.array(quantile_levels) - [0.025, 0.5, 0.975]) < [0.012, 0.04, 0.012]
    ).all()

    snapshot = snapshot_store(store)
    assert (
        len(snapshot["ratio_replicates"]) == 2000
        and len(snapshot["ratio_units"]) == 550
    )
    bootstrap_ratio(
        experiment, units_df.orderBy("hours").repartition(7), store, REVENUE_PER_HOUR
    )
    assert snapshot_store(store) == snapshot


def test_replicates_depend_on_seed_and_only_partial_aggregates_are_shuffled(
    spark, experiment
):
    units_df = spark.range(20_000, numPartitions=2).selectExpr(
        "1L AS experiment_id",
        "int(1 + id % 2) AS exp_group",
        "id AS user_id",
        "sqrt(id) AS revenue",
        "1 AS hours",
    )
    seed_0_df, seed_1_df = (
        bootstrap_ratios(
            experiment, select_ratio_terms(units_df, REVENUE_PER_HOUR), 50, seed
        )
        for seed in (0, 1)
    )
    assert len(set(rows_of(seed_0_df)) & set(rows_of(seed_1_df))) == 1
    plan = seed_0_df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffle_inputs = [
        plan[i + 1]
        for i, node in enumerate(plan)
        if "Exchange hashpartitioning" in node
    ]
    assert (
        shuffle_inputs
        and all("partial_" in node for node in shuffle_inputs)
        and "Generate" not in "".join(plan)
    )


def test_skips_zero_denominator_replicates_and_handles_null_and_non_finite_terms(
    spark, experiment, store
):
    units_df = create_units_df(
        spark,
        [
            (1, 3.0, 2.0),
            (1, math.nan, 1.0),
            (2, None, 5.0),
            (2, 1.0, math.inf),
            (None, 1.0, 1.0),
        ],
    )
    assert rows_of(bootstrap_ratio(experiment, units_df, store, REVENUE_PER_HOUR)) == [
        (1, 1, 1, 1.5, 0, -1.5, -1.5, -1.5, -1.5)
    ]
    non_null_fraction = np.mean(
        [
            row["difference"] is not None
            for row in read_stored_rows(store, "ratio_replicates")
        ]
    )
    assert non_null_fraction == pytest.approx((1 - 1 / math.e) ** 2, abs=0.04)


@pytest.mark.parametrize("ratio", [Ratio("revenue", "nothing"), Ratio("city", "hours")])
def test_missing_or_non_numeric_term_is_rejected_before_any_write(
    spark, experiment, store, ratio
):
    with pytest.raises(SchemaError, match="none of the numeric columns"):
        bootstrap_ratio(
            experiment,
            create_units_df(spark, []).withColumn("city", F.lit("Northby")),
            store,
            ratio,
        )
    assert not store.exists("")
