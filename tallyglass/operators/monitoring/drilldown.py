"""Alert drill-downs: intraday metric overlays and the top contributing cities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import (
    bucket_start,
    event_bucket,
    event_date,
    hour_minute,
    shift_time,
    utc_date,
)
from tallyglass.operators.joins import broadcast_if_small, row_weight
from tallyglass.operators.metrics.catalog import CATALOG, evaluate_catalog
from tallyglass.operators.metrics.formulas import (
    Formula,
    group_metrics_by_log,
    evaluate_formulas,
)
from tallyglass.operators.metrics.measures import counter_sums
from tallyglass.operators.metrics.slices import LEVEL, TOTAL, Slice, explode_slices
from tallyglass.operators.monitoring.baselines import QUIET_PERIOD, is_monitored
from tallyglass.operators.monitoring.notifications import get_fired_alerts
from tallyglass.operators.monitoring.windows import (
    DAYS_AGO,
    WINDOW_BUCKETS,
    explode_offsets,
    required_periods,
    seasonal_offsets,
)
from tallyglass.periods import (
    BUCKET,
    DAY,
    EMPTY_PERIOD,
    Period,
    date_of,
    merge_periods,
    floor_to_bucket,
    start_of_day,
)
from tallyglass.session import materialize
from tallyglass.sources.alert_log import SERIES_KEY
from tallyglass.zones import UTC_ZONE, Zone

ADDITIVE_METRICS = ("likes", "views", "messages")

_ALERT_KEYS = ("alert_time", "slice", "logged_level", "metric")
_YESTERDAY = (1,)


def overlay_periods(
    as_of: datetime, days_ago: Sequence[int] = DAYS_AGO
) -> list[Period]:
    """Return the monitored period of each overlaid date, up to the last bucket closed at ``as_of``."""
    day_starts = [start_of_day(date_of(as_of)) - days * DAY for days in days_ago]
    return [
        Period(start + QUIET_PERIOD, min(start + DAY, floor_to_bucket(as_of)))
        for start in day_starts
    ]


def build_intraday_overlay(
    activity: DataFrame, as_of: datetime, slices: Sequence[Slice]
) -> DataFrame:
    """Compute every catalogue metric by time of day, labelling each date in days before ``as_of``."""
    values = evaluate_catalog(
        explode_slices(activity, slices), [event_bucket(), *LEVEL]
    )
    return values.select(
        F.datediff(F.lit(date_of(as_of)), utc_date("bucket_time")).alias("days_ago"),
        event_date("bucket_time"),
        hour_minute("bucket_time").alias("hour_min"),
        *LEVEL,
        "metric",
        "value",
    )


@dataclass(frozen=True)
class FiredAlerts:
    """Fired alerts from an alert log for selected slices and metrics, with their local ``dates`` in ``zone``.

    ``weight`` estimates broadcast size: the number of alerts, where one with a long level string counts as several.
    """

    rows: DataFrame
    weight: int
    dates: Sequence[date]
    slices: Sequence[Slice]
    metrics: Sequence[str]
    formulas: Sequence[Formula]
    zone: Zone

    @classmethod
    def of(
        cls,
        alert_log: DataFrame,
        slices: Sequence[Slice],
        metrics: Sequence[str] = tuple(CATALOG),
    ) -> FiredAlerts:
        return cls.of_distinct(
            materialize(get_fired_alerts(alert_log)), slices, metrics
        )

    @classmethod
    def of_distinct(
        cls,
        fired_alerts: DataFrame,
        slices: Sequence[Slice],
        metrics: Sequence[str],
        formulas: Sequence[Formula] = (),
        zone: Zone = UTC_ZONE,
    ) -> FiredAlerts:
        """Build from deduplicated alerts. ``fired_alerts`` should be cheap to re-read."""
        metric_names = [*metrics, *(formula.name for formula in formulas)]
        is_selected = F.col("slice").isin([s.name for s in slices]) & F.col(
            "metric"
        ).isin(metric_names)
        is_total = F.col("slice") == TOTAL.name
        alerts = fired_alerts.filter(is_selected).select(
            F.col("bucket_time").alias("alert_time"),
            "slice",
            F.when(is_total, TOTAL.levels[0])
            .otherwise(F.col("group_level"))
            .alias("group_level"),
            F.col("group_level").alias("logged_level"),
            "metric",
        )
        weight, dates = alerts.agg(
            F.sum(row_weight("logged_level")), F.collect_set(zone.date("alert_time"))
        ).first()
        return cls(alerts, weight or 0, dates, slices, metrics, formulas, zone)

    @property
    def chart_periods(self) -> list[Period]:
        """The event-time periods required by ``charts``."""
        chart_dates = {day - days * DAY for day in self.dates for days in DAYS_AGO}
        return merge_periods(self.zone.period(day, day) for day in chart_dates) or [
            EMPTY_PERIOD
        ]

    @property
    def breakdown_periods(self) -> list[Period]:
        """The event-time periods required by ``top_cities``."""
        days = (self.zone.period(day, day).widened(BUCKET) for day in self.dates)
        return merge_periods(
            period for day in days for period in required_periods(day, _YESTERDAY)
        ) or [EMPTY_PERIOD]

    def charts(self, activity: DataFrame) -> DataFrame:
        """Return each alert's metric series for its own day up to the alert, the day before and a week before."""
        alert_dates = self.rows.withColumn(
            "days_ago", F.explode(F.lit(list(DAYS_AGO)))
        ).withColumn(
            "event_date", F.date_sub(self.zone.date("alert_time"), F.col("days_ago"))
        )
        alert_dates = broadcast_if_small(alert_dates, self.weight * len(DAYS_AGO))
        join_keys = [*LEVEL, "event_date"]
        monitored_events = activity.filter(
            is_monitored(self.zone.wall_clock("event_time"))
        )
        dated_events = monitored_events.withColumn("event_date", self.zone.date())
        metric_dfs = [
            evaluate_formulas(
                events, [event_bucket(), "event_date"], log_metrics, self.slices
            )
            for events, log_metrics in group_metrics_by_log(dated_events, self.formulas)
        ]
        if self.metrics:
            events = explode_slices(dated_events, self.slices).join(
                alert_dates, join_keys, "left_semi"
            )
            metric_dfs.append(
                evaluate_catalog(events, [event_bucket(), *join_keys], self.metrics)
            )
        return (
            alert_dates.join(
                reduce(DataFrame.unionByName, metric_dfs), [*join_keys, "metric"]
            )
            .filter("bucket_time <= alert_time")
            .withColumn("group_level", F.col("logged_level"))
            .select("alert_time", *SERIES_KEY, "bucket_time", "days_ago", "value")
        )

    def top_cities(self, activity: DataFrame, n_cities: int = 5) -> DataFrame:
        """Return the cities that deviate most from yesterday's baseline, per alert. Metrics must be additive."""
        scaled_diff = WINDOW_BUCKETS * F.col("day_0_count") - F.col("day_1_count")
        rank_window = Window.partitionBy(*_ALERT_KEYS).orderBy(
            F.abs(scaled_diff).desc(), "city"
        )
        return (
            self._city_counts(activity)
            .withColumn("place", F.row_number().over(rank_window))
            .filter(F.col("place") <= n_cities)
            .select(*_ALERT_KEYS, "place", "city", "day_0_count", "day_1_count")
            .withColumnsRenamed(
                {"alert_time": "bucket_time", "logged_level": "group_level"}
            )
            .withColumn("gap", scaled_diff / WINDOW_BUCKETS)
        )

    def _city_counts(self, activity: DataFrame) -> DataFrame:
        """Sum the metric per alert and city over the alert's window and yesterday's baseline window."""
        offsets = seasonal_offsets(_YESTERDAY)
        interval_start = shift_time("alert_time", -F.col("age"))
        # A 15-minute interval that isn't aligned to a bucket boundary also overlaps the next bucket.
        candidate_buckets = [
            bucket_start("since"),
            shift_time(bucket_start("since"), BUCKET),
        ]
        alert_buckets = (
            self.rows.select("*", explode_offsets(offsets))
            .withColumns(
                {"since": interval_start, "until": shift_time(interval_start, BUCKET)}
            )
            .withColumn("bucket_time", F.explode(F.array(*candidate_buckets)))
            .filter("bucket_time < until")
        )
        alert_buckets = broadcast_if_small(
            alert_buckets, self.weight * len(offsets) * len(candidate_buckets)
        )
        group_keys = [*LEVEL, "bucket_time", "city", "event_time"]
        return (
            explode_slices(
                activity.filter("city IS NOT NULL").select("*", event_bucket()),
                self.slices,
            )
            .join(alert_buckets, [*LEVEL, "bucket_time"], "left_semi")
            .groupBy(*group_keys)
            .agg(*counter_sums())
            .unpivot(group_keys, list(self.metrics), "metric", "n_rows")
            .filter("n_rows > 0")
            .join(alert_buckets, [*LEVEL, "metric", "bucket_time"])
            .filter("since <= event_time AND event_time < until")
            .groupBy(*_ALERT_KEYS, "city")
            .agg(
                *[
                    F.expr(f"sum(if(days_ago = {n}, n_rows, 0)) AS day_{n}_count")
                    for n in (0, 1)
                ]
            )
        )
