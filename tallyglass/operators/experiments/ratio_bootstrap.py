"""Poisson bootstrap for a ratio of any two numeric per-unit columns.

Unlike counts, real values can't be pre-aggregated into cells, so every unit needs its own weights. Weights are never
exploded into rows: each is derived from a hash of the seed, unit and replicate. A task generates them for one
chunk of units at a time and accumulates weighted sums, and only those partial sums are shuffled.

Values are first split into integer digits, so all sums are exact. Results are therefore bitwise reproducible
regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.arrays import mix64
from tallyglass.functions.numeric import is_finite
from tallyglass.functions.randomness import seeded_hash
from tallyglass.operators.experiments.resampling import (
    N_REPLICATES,
    interval_aggregates,
)
from tallyglass.operators.experiments.units import UNIT, Experiments, Ratio
from tallyglass.operators.joins import broadcast_if_small, with_group_aggregates
from tallyglass.tasks import Columns, map_partitions, iter_key_runs

_ARM_KEYS = ("experiment_id", "exp_group")
_SIDES = ("control", "treatment")
_TERMS = ("numerator", "denominator")

# Together, the digits give 19 more bits of precision than a double has for an arm's largest value.
_N_DIGITS, _DIGIT_BITS = 3, 24
_DIGIT_COLUMNS = [f"{term}_{place}" for term in _TERMS for place in range(_N_DIGITS)]
_WEIGHTS_PER_CHUNK = 1 << 17

# Lookup table from 16 random bits to a Poisson(1) variate, and the SplitMix64 increment for a unit's counters.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_COUNTER_STEP = np.uint64(0x9E3779B97F4A7C15)


def select_ratio_terms(units: DataFrame, ratio: Ratio) -> DataFrame:
    """Select each unit's ``numerator`` and ``denominator``, replacing nulls with 0.

    Rows with a null key or a non-finite term are dropped.
    """
    values = (
        F.coalesce(F.col(column).cast("double"), F.lit(0.0)) for column in ratio.columns
    )
    terms = units.select(*UNIT, *values).toDF(*UNIT, *_TERMS)
    return terms.dropna().filter(is_finite("numerator") & is_finite("denominator"))


def bootstrap_ratios(
    experiments: Experiments,
    terms: DataFrame,
    n_replicates: int = N_REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute both groups' ratios of sums and their ``difference``, per non-empty experiment and ``replicate``.

    Replicate 0 gives every unit a weight of 1, so it holds the observed values. ``terms`` is scanned twice.
    """
    exponents = [_scale_exponent(term).alias(f"{term}_exponent") for term in _TERMS]
    with_exponents = with_group_aggregates(
        terms, _ARM_KEYS, *exponents, max_groups=experiments.max_arms
    )
    arm = [*_ARM_KEYS, *(f"{term}_exponent" for term in _TERMS)]
    keyed = with_exponents.select(
        *arm, *_TERMS, seeded_hash(seed, "exp_group", "user_id").alias("key")
    )
    schema = ", ".join(f"{name} long" for name in (*arm, "replicate", *_DIGIT_COLUMNS))
    partial_sums = map_partitions(
        keyed.sortWithinPartitions(*_ARM_KEYS),
        partial(_sum_digits_by_arm, arm, n_replicates),
        schema,
    )
    ratios = (
        partial_sums.groupBy(*arm, "replicate")
        .agg(F.try_divide(*map(_total_from_digits, _TERMS)).alias("ratio"))
        .withColumn("replicate", F.col("replicate").cast("int"))
    )
    pivoted = _pivot_by_side(experiments, ratios, "ratio", "replicate")
    return pivoted.withColumn(
        "difference", F.col("ratio_treatment") - F.col("ratio_control")
    )


def compute_ratio_interval(
    experiments: Experiments, terms: DataFrame, replicates: DataFrame
) -> DataFrame:
    """Return each experiment's arm sizes, ratios and effect, with the median and 95% CI of the non-null replicates."""
    arm_sizes = _pivot_by_side(
        experiments, terms.groupBy(*_ARM_KEYS).agg(F.count("*").alias("n")), "n"
    )
    observed = (
        replicates.filter("replicate = 0")
        .drop("replicate")
        .withColumnRenamed("difference", "observed_diff")
    )
    intervals = (
        replicates.filter("replicate > 0")
        .groupBy("experiment_id")
        .agg(*interval_aggregates())
    )
    return experiments.complete(
        arm_sizes.join(observed, "experiment_id").join(intervals, "experiment_id")
    )


def _pivot_by_side(
    experiments: Experiments, arms: DataFrame, column: str, *keys: str
) -> DataFrame:
    aggregates = [
        F.max(
            F.when(F.col("exp_group") == F.col(f"{side}_group"), F.col(column))
        ).alias(f"{column}_{side}")
        for side in _SIDES
    ]
    joined = arms.join(
        broadcast_if_small(experiments.table, experiments.count), "experiment_id"
    )
    return joined.groupBy("experiment_id", *keys).agg(*aggregates)


def _scale_exponent(term: str) -> Column:
    return F.coalesce(F.floor(F.log2(F.max(F.abs(term)))) + 1, F.lit(0))


def _total_from_digits(term: str) -> Column:
    mantissa = sum(
        F.sum(f"{term}_{place}") / 2.0 ** (place * _DIGIT_BITS)
        for place in range(_N_DIGITS)
    )
    return mantissa * F.pow(2.0, F.col(f"{term}_exponent") - _DIGIT_BITS)


def _sum_digits_by_arm(
    arm: list[str], n_replicates: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for arm_key, runs in groupby(iter_key_runs(batches, arm), itemgetter(0)):
        totals = sum(_sum_weighted_digits(units, n_replicates) for _, units in runs)
        yield *(np.full(n_replicates + 1, value) for value in arm_key), np.arange(
            n_replicates + 1
        ), *totals


def _sum_weighted_digits(units: pa.RecordBatch, n_replicates: int) -> np.ndarray:
    """For each of ``_DIGIT_COLUMNS``, return the unweighted sum followed by each replicate's weighted sum."""
    digits = np.array(
        [
            digit
            for term in _TERMS
            for digit in _split_into_digits(units[term], units[f"{term}_exponent"])
        ]
    )
    keys = units["key"].to_numpy().view(np.uint64)
    chunk_size = max(1, _WEIGHTS_PER_CHUNK // n_replicates)
    counters = np.arange(math.ceil(n_replicates / 4), dtype=np.uint64) * _COUNTER_STEP
    totals = np.zeros((len(digits), n_replicates), np.int64)
    for start in range(0, len(keys), chunk_size):
        bits = mix64(keys[start : start + chunk_size, None] + counters).view(np.uint16)[
            :, :n_replicates
        ]
        totals += (
            digits[:, start : start + chunk_size]
            @ _POISSON_LOOKUP.take(bits).astype(float)
        ).astype(np.int64)
    return np.column_stack([digits.astype(np.int64).sum(axis=1), totals])


def _split_into_digits(values: pa.Array, exponents: pa.Array) -> Iterator[np.ndarray]:
    remainder = np.ldexp(values.to_numpy(), -exponents.to_numpy())
    for _ in range(_N_DIGITS):
        remainder, digit = np.modf(remainder * 2**_DIGIT_BITS)
        yield digit
