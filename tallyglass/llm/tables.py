"""Materialization and join helpers that tolerate executor loss and data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.session import materialize, new_run_dir, get_shuffle_partitions

# Sorting the n-grams of this much text takes about 100 MB of task memory.
TEXT_BYTES_PER_SHARD = 8 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    path = new_run_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Run ``materialize_parquet`` and delete the write's shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING, "false")
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only groups that satisfy ``having``.

    The aggregates are checkpointed because adaptive query execution only splits skewed partitions
    when both sides of the join are plain shuffles.
    """
    aggregated = df.groupBy(*keys).agg(*aggregates)
    return df.join(
        materialize(aggregated if having is None else aggregated.filter(having)),
        list(keys),
    )


def shard_count(docs: DataFrame) -> int:
    """Return the number of hash shards for the n-grams of ``docs``, sized so each fits in task memory."""
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / TEXT_BYTES_PER_SHARD),
    )


def explode_range(count: Column | str) -> Column:
    """Generate one row per integer in ``[0, count)``. ``count`` must be positive."""
    count = F.col(count) if isinstance(count, str) else count
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
