"""Analysis jobs for one experiment period. Each overwrites its tables, so use a separate store per analysis."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyglass.operators.experiments import readouts, resampling
from tallyglass.operators.experiments.distribution import histogram
from tallyglass.operators.experiments.ratio_bootstrap import (
    compute_ratio_interval,
    select_ratio_terms,
    bootstrap_ratios,
)
from tallyglass.operators.experiments.sensitivity import (
    compute_minimum_detectable_effects,
)
from tallyglass.operators.experiments.sessions import (
    SESSION_GAP,
    aggregate_unit_sessions,
)
from tallyglass.operators.experiments.transforms import (
    linearized_units,
    to_samples,
    unit_value,
    with_rates,
)
from tallyglass.operators.experiments.units import (
    ARM,
    CTR,
    UNIT,
    Experiments,
    Ratio,
    aggregate_group_units,
    aggregate_cells,
)
from tallyglass.periods import DAY, Period
from tallyglass.session import materialize, run_concurrently
from tallyglass.sources.schemas import EXPERIMENTS, SchemaError, TableSchema
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse


def run_aa_test(
    warehouse: Warehouse,
    store: Store,
    period: Period,
    groups: tuple[int, int],
    n_iterations: int = resampling.N_ITERATIONS,
    sample_size: int = resampling.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Validate a traffic split by measuring the false positive rate of resampled A/A tests.

    A valid split gives about 5%. Writes all p-values and their histogram.
    """
    units = aggregate_group_units(
        warehouse.needing("exp_group").feed_activity(period), groups
    ).dropna(subset="ctr")
    population = resampling.Population(units, seed)
    test_results = store.replace(
        "aa_pvalues", population.test_samples(groups, n_iterations, sample_size)
    )
    p_values = test_results.select(
        F.lit("p_value").alias("statistic"), F.col("p_value").alias("value")
    )
    store.replace("aa_histogram", histogram(p_values, ["statistic"], max_charts=1))
    n_a, n_b = (F.lit(population.sizes.get(group, 0)).cast("long") for group in groups)
    return test_results.agg(
        n_a.alias("n_a"),
        n_b.alias("n_b"),
        F.try_divide(resampling.count_rejections() * 100, F.count("*")).alias(
            "false_positive_pct"
        ),
    )


def run_ab_test(
    warehouse: Warehouse,
    store: Store,
    period: Period,
    groups: tuple[int, int],
    n_replicates: int = resampling.N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compare control and treatment using both significance tests on raw, smoothed and bucketed CTR.

    Writes the test results, per-user values, group summary, bootstrap results and histograms.
    """
    experiment = Experiments.of_pairs(warehouse.spark, [groups], period)
    units = _load_units_with_rates(warehouse, experiment)
    replicates = materialize(
        resampling.bootstrap_replicates(
            aggregate_cells(units, ARM), ARM, n_replicates, seed
        )
    )
    bootstrap_samples = replicates.select(
        *ARM, F.lit("bootstrap").alias("transformation"), F.col("ctr").alias("value")
    )
    differences = resampling.compute_replicate_differences(replicates)
    ctr_cols = [unit_value(name).alias(f"{name}_ctr") for name in ("raw", "smoothed")]
    tables = {
        "ab_tests": readouts.run_tests(
            experiment, units, readouts.RATIO_TRANSFORMATIONS
        ),
        "ab_units": units.select(*UNIT, *CTR.columns, *ctr_cols),
        "ab_groups": readouts.summarize_arms(experiment, units),
        "ab_bootstrap": replicates,
        "ab_bootstrap_differences": differences,
        "ab_difference_histogram": resampling.difference_histogram(differences),
        "ab_histograms": _build_histograms(
            experiment,
            to_samples(units, ["raw", "smoothed"]).unionByName(bootstrap_samples),
            3,
        ),
    }
    written_tables = _write_all(store, experiment, tables)
    return written_tables["ab_tests"].drop("control_group", "treatment_group")


def run_linearized_test(
    warehouse: Warehouse, store: Store, period: Period, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Run Welch's t-tests on raw CTR and linearized likes for each (control, treatment) pair.

    Writes the test results, per-user values and their histograms.
    """
    experiments = Experiments.of_pairs(warehouse.spark, pairs, period)
    units = _load_units_with_rates(warehouse, experiments)
    transformations = ["raw", "linearized"]
    tables = {
        "linearized_tests": readouts.welch_by_transformation(
            experiments, units, transformations
        ),
        "linearized_units": linearized_units(units),
        "linearized_histograms": _build_histograms(
            experiments, to_samples(units, transformations), 2
        ),
    }
    return _write_all(store, experiments, tables)["linearized_tests"]


def run_bootstrap(
    warehouse: Warehouse,
    store: Store,
    period: Period,
    pairs: Sequence[tuple[int, int]],
    n_replicates: int = resampling.N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each pair's effect on global CTR and write per-replicate effects."""
    experiments = Experiments.of_pairs(warehouse.spark, pairs, period)
    cells = aggregate_cells(
        experiments.units(warehouse.needing("exp_group").feed_activity(period)), ARM
    )
    replicates = resampling.bootstrap_replicates(cells, ARM, n_replicates, seed)
    differences = materialize(resampling.compute_replicate_differences(replicates))
    store.replace("bootstrap_differences", experiments.by_pair(differences))
    return experiments.by_pair(
        experiments.complete(resampling.compute_effect_interval(cells, differences))
    )


def bootstrap_ratio(
    experiments: Experiments,
    units: DataFrame,
    store: Store,
    ratio: Ratio,
    n_replicates: int = resampling.N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each experiment's effect on the ratio of two numeric column sums.

    ``units`` must have one row per ``experiment_id``, ``exp_group`` and ``user_id``. Writes the intervals, each
    unit's numerator and denominator, and each replicate's control ratio, treatment ratio and their difference.
    """
    TableSchema(
        "units", dict(zip(UNIT, ("bigint", "int", "bigint"), strict=True))
    ).check(units)
    numeric_cols = [
        field.name for field in units.schema if isinstance(field.dataType, NumericType)
    ]
    if invalid_cols := [
        column for column in ratio.columns if column not in numeric_cols
    ]:
        raise SchemaError(
            f"units: {invalid_cols[0]} is none of the numeric columns {', '.join(numeric_cols)}"
        )
    if n_replicates < 1:
        raise ValueError(f"a bootstrap needs at least 1 replicate, not {n_replicates}")
    ratio_terms = store.replace("ratio_units", select_ratio_terms(units, ratio))
    replicates = materialize(
        bootstrap_ratios(experiments, ratio_terms, n_replicates, seed)
    )
    store.replace("ratio_replicates", replicates.filter("replicate > 0"))
    return store.replace(
        "ratio_intervals", compute_ratio_interval(experiments, ratio_terms, replicates)
    )


def bootstrap_session_ratio(
    warehouse: Warehouse,
    store: Store,
    numerator: str = "minutes",
    denominator: str = "sessions",
    session_gap: timedelta = SESSION_GAP,
    n_replicates: int = resampling.N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap each registered experiment's effect on a ratio metric, by default minutes per feed session.

    The numerator and denominator can each be ``minutes``, ``sessions``, ``feed_rows``, ``likes`` or ``views``.
    """
    experiments = Experiments.from_table(warehouse.table(EXPERIMENTS))
    units = aggregate_unit_sessions(
        experiments,
        warehouse.needing("exp_group").feed_activity(experiments.period),
        session_gap,
    )
    return bootstrap_ratio(
        experiments, units, store, Ratio(numerator, denominator), n_replicates, seed
    )


def size_experiment(
    warehouse: Warehouse,
    store: Store,
    last_date: date,
    durations: Sequence[int] = range(1, 15),
    all_groups: Sequence[int] = range(4),
) -> DataFrame:
    """Write the minimum detectable effect on CTR for each test duration in days, using data through ``last_date``."""
    period = Period.of_dates(last_date - (max(durations) - 1) * DAY, last_date)
    activity = warehouse.needing("exp_group").feed_activity(period)
    return store.replace(
        "experiment_sizing",
        compute_minimum_detectable_effects(activity, last_date, durations, all_groups),
    )


def _load_units_with_rates(warehouse: Warehouse, experiments: Experiments) -> DataFrame:
    units = experiments.units(
        warehouse.needing("exp_group").feed_activity(experiments.period)
    )
    return materialize(with_rates(units, experiments.max_arms))


def _build_histograms(
    experiments: Experiments, samples: DataFrame, n_transformations: int
) -> DataFrame:
    chart_keys = ["experiment_id", "transformation"]
    return histogram(
        samples,
        chart_keys,
        ["exp_group"],
        max_charts=experiments.count * n_transformations,
    )


def _write_all(
    store: Store, experiments: Experiments, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    write_tasks = [
        partial(store.replace, name, experiments.by_pair(df))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(store.spark, *write_tasks), strict=True))
