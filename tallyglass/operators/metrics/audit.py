"""Daily data quality audit of an event log: rows that are excluded from metrics, duplicated or late-arriving."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date, is_on_time
from tallyglass.operators.metrics.slices import OS
from tallyglass.sizing import repartition_by_keys
from tallyglass.sources.schemas import EVENT_LOGS

COUNTED_ACTIONS = ("like", "view")
REGULAR_GROUPS = (0, 1, 2, 3)


def audit_log(df: DataFrame, log_name: str) -> DataFrame:
    """Count the rows that fail each data quality check, per date. A row can fail several checks.

    Rows that match on every column except ``loaded_at`` are duplicates.
    """
    dedup_keys = [
        column for column in EVENT_LOGS[log_name].columns if column != "loaded_at"
    ]

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    def count_unexpected(column: str, expected_values: Iterable) -> Column:
        if column not in dedup_keys:
            return F.lit(0).cast("long")
        return count_where(
            F.col(column).isNull() | ~F.col(column).isin(*expected_values)
        )

    timing_flags = {
        "late": ~is_on_time(),
        "early": F.col("loaded_at") < F.col("event_time"),
    }
    # Duplicates are rare, so map-side aggregation would buffer a task's whole input without shrinking the shuffle.
    deduplicated_df = (
        repartition_by_keys(
            df.withColumns(timing_flags).select(*dedup_keys, *timing_flags),
            dedup_keys,
            df.count(),
        )
        .groupBy(*dedup_keys)
        .agg(
            F.count("*").alias("copies"),
            *[F.count_if(name).alias(name) for name in timing_flags],
        )
    )
    return deduplicated_df.groupBy(F.lit(log_name).alias("log_name"), event_date()).agg(
        F.sum("copies").alias("n_rows"),
        count_where(F.col("user_id").isNull()).alias("null_user_rows"),
        count_unexpected("action", COUNTED_ACTIONS).alias("other_action_rows"),
        count_unexpected("exp_group", REGULAR_GROUPS).alias("ungrouped_rows"),
        count_unexpected("os", OS.levels).alias("unlisted_os_rows"),
        F.sum("late").alias("late_rows"),
        F.sum("early").alias("early_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
    )
