"""Analysis of monitor behaviour from the alert log. The log may contain duplicate keys from reruns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import bucket_start, second_of_day, utc_date
from tallyglass.operators.monitoring.baselines import QUIET_PERIOD, is_monitored
from tallyglass.operators.monitoring.cooldown import (
    COOLDOWN,
    count_fired,
    replay_cooldown,
)
from tallyglass.operators.monitoring.seasonal import (
    DEFAULT_THRESHOLD,
    severity,
    is_anomalous,
)
from tallyglass.operators.ranking import exclusive_running_sum
from tallyglass.periods import BUCKET, DAY, HOUR, as_utc, seconds
from tallyglass.sources.alert_log import EVALUATION_KEY, SERIES_KEY


def replay_log(
    log: DataFrame, threshold: float = DEFAULT_THRESHOLD, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Determine which logged evaluations would fire and which would be suppressed under these settings."""
    return replay_cooldown(log.filter(is_anomalous(threshold)), SERIES_KEY, cooldown)


def sweep_settings(
    log: DataFrame, threshold_pcts: Sequence[int], cooldown_hours: Sequence[int]
) -> DataFrame:
    """Count candidate and fired alerts per series for each combination of threshold and cooldown."""

    def explode_settings(df: DataFrame) -> DataFrame:
        df = df.withColumn("threshold_pct", F.explode(F.lit(list(threshold_pcts))))
        return df.withColumn("cooldown_hours", F.explode(F.lit(list(cooldown_hours))))

    keys = [*SERIES_KEY, "threshold_pct", "cooldown_hours"]
    anomalies = log.filter(is_anomalous(min(threshold_pcts) / 100)).withColumn(
        "severity", severity()
    )
    candidates = explode_settings(anomalies).filter(
        F.col("severity") >= F.col("threshold_pct") / 100
    )
    counts = count_fired(candidates, keys, F.col("cooldown_hours") * seconds(HOUR))
    return (
        explode_settings(log.select(*SERIES_KEY).distinct())
        .join(counts, keys, "left")
        .fillna(0)
    )


def summarize_series_health(
    log: DataFrame, as_of: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Summarize the evaluations, reruns, missed runs, alerts and cooldown status of each series."""
    as_of = as_utc(as_of)
    bucket_time = F.col("bucket_time")
    evaluations = (
        log.filter(bucket_time < as_of)
        .groupBy(*EVALUATION_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(F.col("is_alert") == 1).alias("has_fired"),
        )
    )
    first_bucket = F.min(bucket_time)
    last_bucket = F.max(bucket_time)
    expected_runs = (
        _count_scheduled_runs(last_bucket)
        - _count_scheduled_runs(first_bucket)
        + _is_scheduled(first_bucket).cast("int")
    )
    last_fired = F.max(F.when(F.col("has_fired"), bucket_time))
    return evaluations.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("evaluations"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        first_bucket.alias("first_bucket"),
        last_bucket.alias("last_bucket"),
        (expected_runs - F.count_if(_is_scheduled(bucket_time))).alias("missed_runs"),
        F.count_if("has_fired").alias("fired"),
        last_fired.alias("last_fired"),
        F.coalesce(last_fired > as_of - cooldown, F.lit(False)).alias("cooling"),
    )


def find_incidents(log: DataFrame, threshold: float) -> DataFrame:
    """Group each series' consecutive anomalous evaluations into incidents. Gaps in the log don't end an incident.

    An evaluation is anomalous at ``threshold`` if any of its rows is, fired or not. ``recovered_at`` is the time of the
    series' next evaluation, and ``peak_diff`` is the highest threshold that would still detect the incident.
    """
    evaluations = log.groupBy(*EVALUATION_KEY).agg(
        F.max(F.when(is_anomalous(threshold), severity())).alias("peak"),
        F.bool_or(F.col("is_alert") == 1).alias("fired"),
    )
    bucket_time = F.col("bucket_time")
    is_anomaly = F.col("peak").isNotNull()
    # Gaps and islands: the count of preceding normal evaluations gives an incident and its recovery row the same ID.
    incident_id = exclusive_running_sum(
        (~is_anomaly).cast("int"), SERIES_KEY, ["bucket_time"]
    )
    return (
        evaluations.withColumn("number", incident_id)
        .groupBy(*SERIES_KEY, "number")
        .agg(
            F.min(bucket_time).alias("started_at"),
            F.max(F.when(is_anomaly, bucket_time)).alias("last_abnormal_at"),
            F.max(F.when(~is_anomaly, bucket_time)).alias("recovered_at"),
            F.count("peak").alias("n_evaluations"),
            F.count_if(is_anomaly & F.col("fired")).alias("n_notified"),
            F.max("peak").alias("peak_diff"),
        )
        .filter("n_evaluations > 0")
        .drop("number")
    )


def _is_scheduled(timestamp: Column) -> Column:
    return (bucket_start(timestamp) == timestamp) & is_monitored(timestamp)


def _count_scheduled_runs(timestamp: Column) -> Column:
    """Count the monitored 15-minute bucket starts from the epoch up to and including ``timestamp``."""
    runs_per_day = (DAY - QUIET_PERIOD) // BUCKET
    same_day_runs = (
        F.floor((second_of_day(timestamp) - seconds(QUIET_PERIOD)) / seconds(BUCKET))
        + 1
    )
    return F.unix_date(utc_date(timestamp)).cast("long") * runs_per_day + F.greatest(
        same_day_runs, F.lit(0)
    )
