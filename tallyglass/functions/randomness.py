"""Deterministic hashing and random sampling.

Every draw is derived from a seed and the row's key, so results are independent of row order and
partitioning and are reproducible when a lost task is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's xxhash64 starts from seed 42 and seeds each argument with the hash of those before it.
# This value hashes to 0, so the next argument is hashed with seed 0.
_ZERO_HASH_INPUT = -365884300664092260


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniformly distributed signed 64-bit integer."""
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)


def hash_bucket(identifier: Column | str, n_buckets: int) -> Column:
    """Return the standard unsigned XXH64 (seed 0) of an integer's little-endian bytes, modulo ``n_buckets``."""
    signed_hash = F.xxhash64(F.lit(_ZERO_HASH_INPUT), identifier)
    unsigned_offset = F.when(signed_hash < 0, 2**64 % n_buckets).otherwise(0)
    return ((F.pmod(signed_hash, n_buckets) + unsigned_offset) % n_buckets).cast("int")


def poisson_draws(row_seed: Column, mean: Column, n_draws: int) -> Column:
    """Return an array of independent Poisson samples."""
    return _draw_samples(lambda rng, lam: rng.poisson(lam, n_draws), row_seed, mean)


def heads_draws(row_seed: Column, n_coins: Column, n_draws: int) -> Column:
    """Return an array of independent ``Binomial(n_coins, 0.5)`` samples."""
    return _draw_samples(
        lambda rng, n_trials: rng.binomial(n_trials, 0.5, n_draws), row_seed, n_coins
    )


def _draw_samples(
    sampler: Callable[[np.random.Generator, int], np.ndarray],
    row_seed: Column,
    dist_param: Column,
) -> Column:
    @F.pandas_udf("array<bigint>")
    def draw(seeds: pd.Series, dist_params: pd.Series) -> pd.Series:
        generators = map(np.random.default_rng, seeds.to_numpy().astype(np.uint64))
        return pd.Series(list(map(sampler, generators, dist_params)), dtype=object)

    return draw(row_seed, dist_param)
