"""Helpers that scale the number of shuffle partitions with the row count.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size. A row of IDs and
dimension values compresses to about 15 bytes, but takes several hundred in a task's hash tables and sort buffers.
Stages that hold such rows in memory are therefore sized by row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

ROWS_PER_TASK = 500_000
# A write task buffers each row only once, for sorting.
ROWS_PER_WRITER = 1_000_000
# An aggregation task holds only per-group state, so it can take this many events to avoid map-side buffering.
MAX_EVENTS_PER_TASK = 5_000_000


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash partition by ``keys``, using ``n_rows`` to target ``ROWS_PER_TASK`` rows per task."""
    if n_rows <= ROWS_PER_TASK:
        return rows.repartition(*keys)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(n_cores, math.ceil(n_rows / ROWS_PER_TASK)), *keys)


def compute_partial_sums(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    sum_exprs: Sequence[Column],
    n_events: int,
) -> DataFrame:
    """Compute partial sums by high-cardinality key and level. A group may appear once per input partition.

    A plain ``groupBy`` holds all groups of an input split in memory, then all groups of a shuffle partition. Large
    inputs are therefore repartitioned by key first, salted with the input partition ID to avoid skew from hot keys.

    The map side buffers its shuffle output when the partition count exceeds
    ``spark.shuffle.sort.bypassMergeThreshold``, so tasks grow to ``MAX_EVENTS_PER_TASK`` before crossing it.
    """
    if n_events <= ROWS_PER_TASK:
        return rows.groupBy(*keys, *levels).agg(*sum_exprs)
    bypass_threshold = int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    n_tasks = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        min(math.ceil(n_events / ROWS_PER_TASK), bypass_threshold),
        math.ceil(n_events / MAX_EVENTS_PER_TASK),
    )
    # Spark drops constant grouping keys, so partitioning directly by the keys could trigger a second shuffle.
    salted_df = rows.withColumn(
        "_task", F.pmod(F.hash(*keys, F.spark_partition_id()), F.lit(n_tasks))
    )
    return (
        salted_df.repartitionById(n_tasks, "_task")
        .groupBy("_task", *keys, *levels)
        .agg(*sum_exprs)
        .drop("_task")
    )


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], order: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition so that small table partitions produce few files and large ones are written in parallel.

    Above ``ROWS_PER_WRITER`` rows, range partition by ``partition_by`` and ``order``, with a hash as the tiebreaker.
    """
    if n_rows <= ROWS_PER_WRITER:
        return rows.hint("rebalance", *partition_by)
    hash_cols = [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, IntegralType | StringType)
    ]
    n_tasks = math.ceil(n_rows / ROWS_PER_WRITER)
    return rows.repartitionByRange(
        n_tasks, *partition_by, *order, F.hash(*partition_by, *hash_cols)
    )
