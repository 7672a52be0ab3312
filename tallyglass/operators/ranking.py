"""Exact ranks and quantiles without sorting an entire group in a single task.

Rows are bucketed into consecutive ranges based on their values. Each range is sorted
independently, and only the per-range totals are accumulated across a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.randomness import seeded_hash
from tallyglass.session import materialize, get_shuffle_partitions
from tallyglass.sizing import repartition_by_keys

_HASH_RANGES_PER_PARTITION = 16
_RANGES_PER_E_FOLD = 4096


def value_range(value: Column) -> Column:
    """Map a value to an order-preserving range ID. Ranges are 1/4096 wide near zero and widen with magnitude."""
    return (F.signum(value) * F.log1p(F.abs(value)) * _RANGES_PER_E_FOLD).cast("long")


def exclusive_running_sum(
    weight: Column | str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``weight`` over the preceding rows with the same keys, excluding the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(window), F.lit(0))


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    range_id: Column,
    weight: Column,
) -> DataFrame:
    """Add ``position``, the total ``weight`` of the preceding rows in the group. Keys must not be null.

    ``range_id`` must be non-decreasing when rows are sorted by ``order_by``.
    """
    bucketed = df.withColumn("_range", range_id)
    range_keys = [*keys, "_range"]
    offsets = (
        bucketed.groupBy(*range_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *range_keys,
            exclusive_running_sum("_total", keys, ["_range"]).alias("_offset"),
        )
    )
    return (
        bucketed.withColumn(
            "_within", exclusive_running_sum(weight, range_keys, order_by)
        )
        .join(offsets, range_keys)
        .select(*df.columns, (F.col("_offset") + F.col("_within")).alias("position"))
    )


def exact_quantiles(
    counts: DataFrame,
    explode_groups: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    n_rows: int = 0,
) -> DataFrame:
    """Compute each group's quantile as ``value``, interpolated at the zero-based rank ``level * (n - 1)``.

    ``counts`` holds the frequency ``n`` of each finite ``value`` per cell; its other columns identify the cell.
    ``explode_groups`` replicates a cell's rows for each group containing it, adding the group's ``keys`` and ``level``.
    Only per-range totals are replicated. They locate the one or two ranges containing the quantile, so only
    values in those ranges are joined and sorted. ``n_rows`` is the estimated row count of the replicated totals.
    """
    cell_keys = [
        *(name for name in counts.columns if name not in ("value", "n")),
        "_range",
    ]
    bucketed = materialize(counts.withColumn("_range", value_range(F.col("value"))))
    totals = (
        bucketed.groupBy(*cell_keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("_cell", F.struct(*cell_keys))
    )

    window = Window.partitionBy(*keys).orderBy("_range")
    rank = F.col("rank")

    def cumulative_count(frame_end: int) -> Column:
        return F.coalesce(
            F.sum("n").over(window.rangeBetween(Window.unboundedPreceding, frame_end)),
            F.lit(0),
        )

    def value_at(position: Column) -> Column:
        return F.max(F.when(F.col("position") <= position, F.col("value")))

    rank_columns = {
        "before": cumulative_count(-1),
        "through": cumulative_count(0),
        "rank": F.col("level") * (cumulative_count(Window.unboundedFollowing) - 1),
    }
    # Force a sort-merge join: materialized counts compress so well that Spark would broadcast millions of rows.
    values = repartition_by_keys(
        bucketed.select(F.struct(*cell_keys).alias("_cell"), "value", "n"),
        ["_cell"],
        n_rows,
    ).hint("merge")
    lower = value_at(F.floor(rank))
    upper = value_at(F.ceil(rank))
    return (
        repartition_by_keys(explode_groups(totals), keys, n_rows)
        .select(
            *keys,
            "_cell",
            *[column.alias(name) for name, column in rank_columns.items()],
        )
        .filter((F.col("before") <= F.ceil(rank)) & (F.col("through") > F.floor(rank)))
        .join(values, "_cell")
        .withColumn(
            "position",
            F.col("before") + exclusive_running_sum("n", [*keys, "before"], ["value"]),
        )
        .groupBy(*keys)
        .agg((lower + (upper - lower) * (F.max(rank) % 1)).alias("value"))
    )


def with_shuffled_position(
    df: DataFrame, keys: Sequence[str], identifier: str, seed: int
) -> DataFrame:
    """Number each group's rows from 0 in a pseudorandom order that depends only on the seed and identifiers."""
    hashed = df.withColumn("_hash", seeded_hash(seed, identifier))
    # Use the leading hash bits as the range ID. The number of ranges affects parallelism, but not the order.
    n_bits = (
        _HASH_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    range_id = F.shiftright("_hash", 64 - n_bits)
    return with_position(hashed, keys, ["_hash", identifier], range_id, F.lit(1)).drop(
        "_hash"
    )
