"""Data freshness: determines which bucket a monitor run evaluates, given the data available to it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import (
    bucket_start,
    event_date,
    midnight,
    shift_time,
    utc_date,
)
from tallyglass.operators.metrics.rollup import date_buckets
from tallyglass.periods import BUCKET, from_epoch
from tallyglass.session import materialize

# Runs are scheduled this long after every quarter hour.
RUN_OFFSET = timedelta(minutes=7)


def bucket_before(latest_event_time: Column | str) -> Column:
    """Return the last bucket known to be closed: the one before the latest event's bucket."""
    return shift_time(bucket_start(latest_event_time), -BUCKET)


def last_closed_bucket(events: DataFrame) -> datetime | None:
    """Return the bucket to evaluate given only these raw events, or None if there are none."""
    latest_row = (
        events.orderBy(F.desc("event_time"))
        .select(F.unix_seconds(bucket_before("event_time")))
        .first()
    )
    return None if latest_row is None else from_epoch(latest_row[0])


def replay_runs(events: DataFrame, run_offset: timedelta = RUN_OFFSET) -> DataFrame:
    """Return the latest visible event time, evaluated bucket and lag for each scheduled run on dates with events.

    A run sees events from its own and the previous date that had both occurred and been loaded.
    Each event is assigned to the first run that sees it, and a running maximum forward-fills later runs.
    """
    visible_from = F.greatest("event_time", "loaded_at")
    first_run = shift_time(
        bucket_start(shift_time(visible_from, -run_offset)), run_offset + BUCKET
    )
    arrivals = materialize(
        events.groupBy(event_date(), first_run.alias("first_run")).agg(
            F.max("event_time").alias("newest")
        )
    )
    run_dates = F.explode(F.array("event_date", F.date_add("event_date", 1)))
    latest_per_run = (
        arrivals.withColumn("run_date", run_dates)
        .withColumn(
            "run_time",
            F.greatest("first_run", shift_time(midnight("run_date"), run_offset)),
        )
        .filter(utc_date("run_time") == F.col("run_date"))
        .groupBy("run_time")
        .agg(F.max("newest").alias("newest"))
    )
    runs = date_buckets(arrivals.select("event_date").distinct()).select(
        shift_time("bucket_time", run_offset).alias("run_time")
    )
    latest_event_time = F.max("newest").over(
        Window.partitionBy(utc_date("run_time")).orderBy("run_time")
    )
    lag_seconds = F.unix_seconds("run_time") - F.unix_seconds("bucket_time")
    return (
        runs.join(latest_per_run, "run_time", "left")
        .select("run_time", latest_event_time.alias("newest_event_time"))
        .withColumn("bucket_time", bucket_before("newest_event_time"))
        .withColumn("lag_minutes", F.floor(lag_seconds / 60))
    )
