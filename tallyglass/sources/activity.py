"""The common activity schema that operators use for both event logs.

An activity row is an event with a non-null user ID and four counters, each 0 or 1. Operators only
sum the counters, so they accept pre-aggregated rows as well as individual events.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from tallyglass.sources.schemas import FEED, MESSAGES

COUNTERS = ("feed_rows", "likes", "views", "messages")

_COUNTER_EXPRS = {
    FEED: {
        "feed_rows": "1",
        "likes": "int(action <=> 'like')",
        "views": "int(action <=> 'view')",
    },
    MESSAGES: {"messages": "1"},
}


def to_activity(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Convert batch or streaming event logs, keyed by log name, to activity rows, dropping null user IDs."""
    return union_logs(logs).filter("user_id IS NOT NULL")


def union_logs(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the logs, keeping all rows and columns and adding ``log_name`` and the counters."""
    log_dfs = [
        df.selectExpr(
            "*",
            f"'{log_name}' AS log_name",
            *[
                f"{_COUNTER_EXPRS[log_name].get(counter, 0)} AS {counter}"
                for counter in COUNTERS
            ],
        )
        for log_name, df in logs.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), log_dfs
    )
