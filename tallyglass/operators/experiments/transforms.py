"""Smoothing, bucketing and linearization, which make a per-user ratio less noisy or additive before testing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numeric import snap_to_zero
from tallyglass.functions.randomness import hash_bucket
from tallyglass.operators.experiments.units import ARM, CTR, UNIT, Ratio
from tallyglass.operators.joins import broadcast_if_small, with_group_aggregates

SMOOTHING_STRENGTH = 5
N_USER_BUCKETS = 50

UNIT_TRANSFORMATIONS = ("raw", "smoothed", "linearized")
BUCKETED = "bucketed"


def with_smoothed_ratio(
    units: DataFrame,
    keys: Sequence[str],
    strength: float = SMOOTHING_STRENGTH,
    ratio: Ratio = CTR,
    max_groups: int | None = None,
) -> DataFrame:
    """Add the group's ``global_ctr``, and the unit's ratio shrunk towards it as ``smoothed_ctr``."""
    global_ctr = ratio.overall().alias("global_ctr")
    units_with_rates = with_group_aggregates(
        units, keys, global_ctr, max_groups=max_groups
    )
    return units_with_rates.withColumn(
        "smoothed_ctr", ratio.smoothed(F.col("global_ctr"), strength)
    )


def aggregate_user_buckets(
    units: DataFrame,
    keys: Sequence[str],
    n_buckets: int = N_USER_BUCKETS,
    ratio: Ratio = CTR,
) -> DataFrame:
    """Compute totals and the ratio per ``user_bucket``. A user hashes to the same bucket in every group."""
    return units.groupBy(
        *keys, hash_bucket("user_id", n_buckets).alias("user_bucket")
    ).agg(
        F.count("*").alias("n_units"),
        *ratio.totals(),
        ratio.overall().alias("bucket_ctr"),
    )


def with_rates(
    units: DataFrame, max_arms: int | None = None, ratio: Ratio = CTR
) -> DataFrame:
    """Add the overall ratio for the unit's arm, for both arms pooled, and for the control arm."""
    experiment_window = Window.partitionBy("experiment_id")

    def compute_rate(condition: Column) -> Column:
        totals = [
            F.sum(F.when(condition, F.col(c))).over(experiment_window)
            for c in ratio.columns
        ]
        return F.try_divide(*totals)

    arms = units.groupBy(*ARM).agg(*ratio.totals())
    join_keys = ["experiment_id", "exp_group"]
    rates = arms.select(
        *join_keys,
        ratio.per_unit().alias("arm_rate"),
        compute_rate(F.lit(True)).alias("pooled_rate"),
        compute_rate(F.col("in_control")).alias("control_rate"),
    )
    return units.join(broadcast_if_small(rates, max_arms), join_keys)


def linearized_units(units_with_rates: DataFrame, ratio: Ratio = CTR) -> DataFrame:
    """Linearize the output of ``with_rates`` against both the pooled rate and the control rate."""
    linearized_cols = [
        snap_to_zero(ratio.linearized(F.col(f"{baseline}_rate"))).alias(
            f"linearized_{baseline}"
        )
        for baseline in ("pooled", "control")
    ]
    return units_with_rates.select(*UNIT, *ratio.columns, *linearized_cols)


def unit_value(transformation: str, ratio: Ratio = CTR) -> Column:
    """Return the column for one of the ``UNIT_TRANSFORMATIONS``. Expects ``arm_rate`` and ``pooled_rate``."""
    exprs = {
        "raw": ratio.per_unit(),
        "smoothed": ratio.smoothed(F.col("arm_rate"), SMOOTHING_STRENGTH),
        "linearized": ratio.linearized(F.col("pooled_rate")),
    }
    return exprs[transformation].alias(transformation)


def to_samples(
    units_with_rates: DataFrame, transformations: Sequence[str], ratio: Ratio = CTR
) -> DataFrame:
    """Convert the output of ``with_rates`` to test samples: the arm columns, ``transformation`` and ``value``."""
    buckets = aggregate_user_buckets(units_with_rates, ARM, ratio=ratio).select(
        *ARM,
        F.lit(BUCKETED).alias("transformation"),
        F.col("bucket_ctr").alias("value"),
    )
    value_cols = [
        unit_value(name, ratio) for name in transformations if name != BUCKETED
    ]
    if not value_cols:
        return buckets
    samples = units_with_rates.unpivot(list(ARM), value_cols, "transformation", "value")
    return samples.unionByName(buckets) if BUCKETED in transformations else samples
