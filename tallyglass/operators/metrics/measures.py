"""Measures: the exact counts from which every built-in metric is derived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.sources.activity import COUNTERS

# Maps each distinct-user measure to the counter that must be positive for a user to count as active.
AUDIENCES = {"users_feed": "feed_rows", "users_msg": "messages"}
MEASURES = (*COUNTERS, *AUDIENCES)


def counter_sums() -> list[Column]:
    return [F.expr(f"sum({counter}) AS {counter}") for counter in COUNTERS]


def audience_counts() -> list[Column]:
    """Count distinct users of the feed, the messenger and both. Expects one row per user."""
    conditions = {audience: f"{counter} > 0" for audience, counter in AUDIENCES.items()}
    conditions["users_both"] = " AND ".join(conditions.values())
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def aggregate_per_user(activity: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counters per key and user.

    Rows are partially aggregated before the shuffle, and ``user_id`` is part of the shuffle key,
    so neither a shared account nor a high-traffic bucket causes skew.
    """
    return activity.groupBy(*keys, "user_id").agg(*counter_sums())


def measure(activity: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counters and count distinct active users per key."""
    user_totals = aggregate_per_user(activity, *keys)
    return user_totals.groupBy(*user_totals.columns[: len(keys)]).agg(
        *counter_sums(), *audience_counts()
    )
