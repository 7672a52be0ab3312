"""Cohort retention: how many of the users first seen on a date are active on each later date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.operators.metrics.measures import aggregate_per_user
from tallyglass.periods import EPOCH
from tallyglass.session import materialize

# SQL predicate that defines an active user for each product.
PRODUCTS = {"feed": "feed_rows > 0", "messenger": "messages > 0", "app": "true"}


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute retention per product and cohort for every date with app events, from the cohort date onward.

    Events dated 1970-01-01 are excluded: they come from unset clocks and would put users in a false cohort.
    """
    user_days = aggregate_per_user(
        activity.filter(event_date() != EPOCH.date()), event_date()
    )
    user_window = Window.partitionBy("user_id")
    cohort_dates = {
        product: F.when(
            F.expr(is_active),
            F.min(F.when(F.expr(is_active), F.col("event_date"))).over(user_window),
        )
        for product, is_active in PRODUCTS.items()
    }
    keys = ["product", "cohort_date", "event_date"]
    active_counts = materialize(
        user_days.withColumns(cohort_dates)
        .unpivot("event_date", list(PRODUCTS), "product", "cohort_date")
        .dropna()
        .groupBy(*keys)
        .agg(F.count("*").alias("active_users"))
    )
    event_dates = F.lit(active_counts.agg(F.collect_set("event_date")).first()[0]).cast(
        "array<date>"
    )
    return (
        active_counts.filter("event_date = cohort_date")
        .select("product", "cohort_date", F.col("active_users").alias("cohort_users"))
        .withColumn("event_date", F.explode(event_dates))
        .filter("event_date >= cohort_date")
        .join(active_counts, keys, "left")
        .fillna(0)
        .select(
            *keys,
            F.datediff("event_date", "cohort_date").alias("days_since"),
            "cohort_users",
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )
