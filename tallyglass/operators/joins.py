"""Helpers for large-to-small joins that add a broadcast hint only when the small side is known to fit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Assumes narrow rows (a few short columns), which keeps a broadcast to tens of megabytes at most.
BROADCAST_ROW_LIMIT = 500_000
SHORT_TEXT_BYTES = 64


def row_weight(text: str) -> Column:
    """Return a row's weight towards the broadcast limit, based on the byte length of the ``text`` column."""
    return 1 + F.floor(F.octet_length(text) / SHORT_TEXT_BYTES)


def broadcast_if_small(rows: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, an upper bound on the row count, is within the limit.

    Otherwise adaptive query execution picks the join strategy from runtime statistics, and splits
    skewed partitions if it has to shuffle.
    """
    is_small = max_rows is not None and max_rows <= BROADCAST_ROW_LIMIT
    return F.broadcast(rows) if is_small else rows


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode a small set of literal records into one row each, avoiding a join."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    max_groups: int | None = None,
) -> DataFrame:
    """Join each group's aggregates back onto its rows. Keys must not be null.

    Unlike a window function, this doesn't require all of a group's rows in a single task.
    """
    summary = rows.groupBy(*keys).agg(*aggregates)
    return rows.join(broadcast_if_small(summary, max_groups), list(keys))
