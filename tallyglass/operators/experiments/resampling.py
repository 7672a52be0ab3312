"""Resampling: fixed-size samples, A/A tests and the Poisson bootstrap."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.randomness import heads_draws, poisson_draws, seeded_hash
from tallyglass.operators.experiments.distribution import N_BINS, bin_index
from tallyglass.operators.experiments.significance import (
    compute_side_moments,
    welch_test,
    with_welch,
)
from tallyglass.operators.experiments.transforms import UNIT_TRANSFORMATIONS, unit_value
from tallyglass.operators.experiments.units import ARM, CTR, aggregate_cells
from tallyglass.operators.joins import broadcast_if_small, with_group_aggregates
from tallyglass.operators.ranking import with_shuffled_position
from tallyglass.session import materialize

SAMPLE_SIZE = 500
N_ITERATIONS = 10_000
N_REPLICATES = 2_000
N_SPLITS = 1_000
SIGNIFICANCE_LEVEL = 0.05

_DRAWS_PER_TASK = 1_000_000
_INTERVAL_QUANTILES = {"diff_low": 0.025, "diff_median": 0.5, "diff_high": 0.975}


class Population:
    """Units of a set of experiment groups, indexed once for sampling with replacement.

    Each draw hashes to a unit index. After indexing, the cost of drawing is independent of the
    population size.
    """

    def __init__(self, units: DataFrame, seed: int = 0):
        self.seed = seed
        self.units = materialize(
            with_shuffled_position(units, ["exp_group"], "user_id", seed)
        )
        self.sizes = dict(sorted(self.units.groupBy("exp_group").count().collect()))

    def draw(self, n_samples: int = 1, sample_size: int = SAMPLE_SIZE) -> DataFrame:
        """Sample units from every group, labelling each row with a one-based ``iteration`` and ``draw``."""
        group_offsets = dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=0), strict=False)
        )
        sampled_index = F.pmod(
            seeded_hash(self.seed, "exp_group", "iteration", "draw"), F.col("size")
        )
        draws = (
            self.units.sparkSession.range(1, n_samples + 1)
            .select(F.col("id").cast("int").alias("iteration"))
            .withColumn(
                "exp_group", F.explode(F.lit(list(self.sizes)).cast("array<int>"))
            )
            .withColumns(
                {
                    "start": _lookup_by_group(group_offsets),
                    "size": _lookup_by_group(self.sizes),
                }
            )
            .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(sample_size))))
            .select(
                "iteration", "draw", (F.col("start") + sampled_index).alias("position")
            )
        )
        indexed_units = self.units.withColumn(
            "position", _lookup_by_group(group_offsets) + F.col("position")
        )
        n_draws = n_samples * sample_size * len(self.sizes)
        n_units = sum(self.sizes.values())
        if n_draws < n_units:
            draws = broadcast_if_small(draws, n_draws)
        else:
            indexed_units = broadcast_if_small(indexed_units, n_units)
        return draws.join(indexed_units, "position").drop("position")

    def test_samples(
        self,
        groups: tuple[int, int],
        n_iterations: int = N_ITERATIONS,
        sample_size: int = SAMPLE_SIZE,
    ) -> DataFrame:
        """Run Welch's t-test on ``ctr`` for repeated samples of two groups. Return no rows if either is empty."""
        samples = self.draw(n_iterations, sample_size).select(
            "iteration",
            F.col("ctr").alias("value"),
            (F.col("exp_group") == groups[0]).alias("in_control"),
            (F.col("exp_group") == groups[1]).alias("in_treatment"),
        )
        a, b = F.col("control"), F.col("treatment")
        return with_welch(
            compute_side_moments(samples, ["iteration"]).filter((a.n > 0) & (b.n > 0))
        ).select(
            "iteration",
            a.mean.alias("mean_a"),
            b.mean.alias("mean_b"),
            a.variance.alias("var_a"),
            b.variance.alias("var_b"),
            "t_stat",
            "p_value",
        )


def count_rejections(alpha: float = SIGNIFICANCE_LEVEL) -> Column:
    """Return an aggregate expression counting the tests that reject the null hypothesis."""
    return F.count_if(F.col("p_value") <= alpha)


def calibrate_transformations(
    units: DataFrame, n_splits: int = N_SPLITS, seed: int = 0
) -> DataFrame:
    """Run A/A tests on random 50/50 splits of comparable units and count each transformation's ``rejections``.

    All units in a cell are assigned with a single binomial draw.
    """
    cells = aggregate_cells(units.filter(F.col(CTR.denominator) > 0), [])
    cell_size = F.col("n_units")
    weight = F.col("weight")
    n_units, pooled_rate = cells.agg(F.sum(cell_size), CTR.overall(cell_size)).first()
    splits = (
        _with_replicate_weights(cells, [], heads_draws, n_splits, seed)
        .withColumn("in_control", F.explode(F.lit([True, False])))
        .withColumns(
            {
                "in_treatment": ~F.col("in_control"),
                "weight": F.when(F.col("in_control"), weight).otherwise(
                    cell_size - weight
                ),
                "pooled_rate": F.lit(pooled_rate).cast("double"),
            }
        )
        .filter(weight > 0)
    )
    arm_keys = ["replicate", "in_control", "in_treatment"]
    with_rates = with_group_aggregates(
        splits, arm_keys, CTR.overall(weight).alias("arm_rate"), max_groups=2 * n_splits
    )
    values = [unit_value(name) for name in UNIT_TRANSFORMATIONS]
    samples = with_rates.unpivot(
        [*arm_keys, "weight"], values, "transformation", "value"
    )
    test_results = welch_test(samples, ["replicate", "transformation"], weight="weight")

    all_transformations = units.sparkSession.range(1).select(
        F.explode(F.lit(list(UNIT_TRANSFORMATIONS))).alias("transformation")
    )
    padded = test_results.unionByName(all_transformations, allowMissingColumns=True)
    return padded.groupBy("transformation").agg(
        F.lit(n_units or 0).cast("long").alias("n_units"),
        count_rejections().cast("int").alias("rejections"),
    )


def bootstrap_replicates(
    cells: DataFrame,
    keys: Sequence[str] = ARM,
    n_replicates: int = N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute totals and CTR under independent Poisson(1) unit weights (Hanley and MacGibbon, 2006).

    The weights of a cell's m units sum to one Poisson(m) draw, so the cost scales with cells times
    replicates rather than units times replicates. ``keys`` must include ``exp_group``.
    """
    weight = F.col("weight")
    totals = [
        F.sum(F.col(column) * weight).alias(f"weighted_{column}")
        for column in CTR.columns
    ]
    weighted = _with_replicate_weights(
        cells, ["exp_group"], poisson_draws, n_replicates, seed
    )
    return weighted.groupBy(*keys, "replicate").agg(
        *totals, CTR.overall(weight).alias("ctr")
    )


def compute_replicate_differences(replicates: DataFrame) -> DataFrame:
    """Compute treatment CTR minus control CTR, per experiment and replicate."""
    return replicates.groupBy("experiment_id", "replicate").agg(
        _ctr_difference().alias("difference")
    )


def compute_observed_effect(cells: DataFrame) -> DataFrame:
    """Compute the difference in global CTR (treatment minus control) per experiment."""
    arm_ctrs = cells.groupBy(*ARM).agg(CTR.overall(F.col("n_units")).alias("ctr"))
    return arm_ctrs.groupBy("experiment_id").agg(
        _ctr_difference().alias("observed_diff")
    )


def compute_effect_interval(cells: DataFrame, differences: DataFrame) -> DataFrame:
    """Return the observed difference in global CTR, with the bootstrap median and 95% confidence interval."""
    return compute_observed_effect(cells).join(
        differences.groupBy("experiment_id").agg(*interval_aggregates()),
        "experiment_id",
    )


def interval_aggregates() -> list[Column]:
    """Return aggregate expressions for the 2.5th, 50th and 97.5th percentiles of ``difference``."""
    return [
        F.percentile("difference", quantile).alias(name)
        for name, quantile in _INTERVAL_QUANTILES.items()
    ]


def difference_histogram(differences: DataFrame) -> DataFrame:
    """Build a histogram of replicate differences per experiment, including empty bins."""
    bins = F.col("bins")
    bounds = [F.min("difference").alias("lo"), F.max("difference").alias("hi")]
    return (
        differences.groupBy("experiment_id")
        .agg(F.collect_list("difference").alias("all"), *bounds)
        .withColumn(
            "bins", F.transform("all", lambda difference: bin_index(difference))
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))))
        .select(
            "experiment_id",
            "bin",
            "lo",
            "hi",
            F.size(bins).cast("long").alias("n_valid"),
            F.size(F.filter(bins, lambda bin_id: bin_id == F.col("bin")))
            .cast("long")
            .alias("n_replicates"),
        )
    )


def _lookup_by_group(values_by_group: dict[int, int]) -> Column:
    lookup = F.create_map(
        *[F.lit(part) for entry in values_by_group.items() for part in entry]
    )
    return lookup.cast("map<int, bigint>")[F.col("exp_group")]


def _ctr_difference() -> Column:
    def get_ctr(side: str) -> Column:
        return F.max(F.when(F.col(side), F.col("ctr")))

    return get_ctr("in_treatment") - get_ctr("in_control")


def _with_replicate_weights(
    cells: DataFrame,
    hash_keys: Sequence[str],
    draw_weights: Callable[[Column, Column, int], Column],
    n_replicates: int,
    seed: int,
) -> DataFrame:
    """Explode each cell into one row per ``replicate``, with a random ``weight`` to use instead of its unit count."""
    weights = draw_weights(
        seeded_hash(seed, *hash_keys, *CTR.columns), F.col("n_units"), n_replicates
    )
    # The input is small before the explode, so adaptive query execution would coalesce it into one partition.
    repartitioned = cells.repartition(
        1 + cells.count() * n_replicates // _DRAWS_PER_TASK, *CTR.columns
    )
    exploded = repartitioned.select(
        "*", F.posexplode(weights).alias("replicate", "weight")
    )
    return exploded.withColumn("replicate", F.col("replicate") + 1)
