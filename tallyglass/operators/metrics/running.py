"""Incrementally maintained measures per time window that stay exact when rows arrive out of order.

Counters are additive. Distinct user counts are too, provided only users new to a window are counted, so the
users seen in each bucket are stored in a table partitioned by date. New rows are compared only with nearby
buckets, and only affected dates are updated. There is no lateness cutoff, and old dates cost only storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket, event_date, shift_time
from tallyglass.operators.metrics.measures import (
    AUDIENCES,
    MEASURES,
    counter_sums,
    aggregate_per_user,
)
from tallyglass.operators.metrics.slices import LEVEL, TOTAL, Slice, stack_levels
from tallyglass.periods import (
    BUCKET,
    Period,
    dates_in,
    from_epoch,
    merge_periods,
    seconds,
    within,
)
from tallyglass.session import materialize, run_concurrently
from tallyglass.sizing import repartition_by_keys
from tallyglass.sources.activity import COUNTERS
from tallyglass.sources.incremental import VersionedTable, Revision

_USER_KEYS = ("user_id", "log_name", *LEVEL)
_DATE_LEVEL_SCHEMA = "event_date date, slice string, group_level string"


@dataclass(frozen=True)
class RunningMeasures:
    """Measures over windows of ``n_buckets`` buckets that slide by one bucket. Also stores ``derived`` columns."""

    name: str
    derived: Mapping[str, Column] = field(default_factory=dict)
    width: timedelta = BUCKET
    n_buckets: int = 1
    slices: Sequence[Slice] = (TOTAL,)

    def to_visits(self, activity: DataFrame, *keys: str) -> DataFrame:
        """Aggregate events per user, log, bucket and level."""
        users = aggregate_per_user(
            activity,
            *keys,
            "log_name",
            event_bucket(self.width),
            *[s.level() for s in self.slices],
        )
        id_columns = [*keys, "log_name", "bucket_time", "user_id", *COUNTERS]
        return stack_levels(users, id_columns, [s.name for s in self.slices])

    def merge(self, revision: Revision, visits: DataFrame) -> None:
        """Merge visits into the stored measures. ``visits`` is read twice, so it should be cheap to evaluate."""
        starts, n_visits = visits.agg(
            F.collect_set(F.unix_seconds("bucket_time")), F.count("*")
        ).first()
        affected_periods = merge_periods(
            Period(start, start + self.width) for start in map(from_epoch, starts)
        )
        if not affected_periods:
            return
        padding = (self.n_buckets - 1) * self.width
        lookup_periods = merge_periods(
            period.widened(padding) for period in affected_periods
        )
        stored_visits = revision.read(self._seen, dates_in(lookup_periods)).filter(
            within("bucket_time", lookup_periods)
        )
        visit_gaps = materialize(
            self._compare(visits, stored_visits, n_visits + stored_visits.count())
        )

        new_visits = visit_gaps.filter(~F.col("is_old")).select(
            event_date("bucket_time"), "bucket_time", *_USER_KEYS
        )
        affected_dates = dates_in(
            Period(period.start - padding, period.end) for period in affected_periods
        )
        totals = (
            revision.read(self._totals, affected_dates)
            .unionByName(self._to_windows(visit_gaps))
            .groupBy("event_date", "window_start", *LEVEL)
            .agg(*[F.sum(name).alias(name) for name in MEASURES])
        )
        run_concurrently(
            revision.store.spark,
            partial(
                revision.add,
                self._seen,
                dates_in(affected_periods),
                new_visits,
                n_rows=n_visits,
            ),
            partial(
                revision.replace,
                self._totals,
                affected_dates,
                totals.withColumns(dict(self.derived)),
            ),
        )

    def read(self, revision: Revision) -> DataFrame:
        return revision.read(self._totals).withColumns(dict(self.derived))

    @cached_property
    def _seen(self) -> VersionedTable:
        ddl = f"{_DATE_LEVEL_SCHEMA}, bucket_time timestamp, user_id bigint, log_name string"
        return VersionedTable(
            f"{self.name}_users", ddl, "event_date", order=("bucket_time",)
        )

    @cached_property
    def _totals(self) -> VersionedTable:
        measures_ddl = ", ".join(f"{name} bigint" for name in MEASURES)
        ddl = f"{_DATE_LEVEL_SCHEMA}, window_start timestamp, {measures_ddl}"
        return VersionedTable(self.name, ddl, "event_date")

    def _compare(
        self, visits: DataFrame, stored_visits: DataFrame, n_rows: int
    ) -> DataFrame:
        """Add each visit's distance, in buckets, from the user's previous visit and to their next stored one."""
        all_visits = visits.withColumn("is_old", F.lit(False)).unionByName(
            stored_visits.withColumn("is_old", F.lit(True)), allowMissingColumns=True
        )
        bucket_index = F.unix_seconds("bucket_time") / seconds(self.width)
        user_window = Window.partitionBy(*_USER_KEYS).orderBy("bucket_time")
        next_stored = F.min(F.when(F.col("is_old"), bucket_index)).over(
            user_window.rowsBetween(0, self.n_buckets - 1)
        )
        gaps = {
            "since_any": bucket_index - F.lag(bucket_index).over(user_window),
            "until_old": next_stored - bucket_index,
        }
        return (
            repartition_by_keys(all_visits, _USER_KEYS, n_rows)
            .groupBy(*_USER_KEYS, "bucket_time")
            .agg(*counter_sums(), F.bool_or("is_old").alias("is_old"))
            .withColumns(
                {
                    name: F.least(gap, F.lit(self.n_buckets))
                    for name, gap in gaps.items()
                }
            )
            .dropna(subset=list(COUNTERS))
        )

    def _to_windows(self, visit_gaps: DataFrame) -> DataFrame:
        """Compute per-window increments, counting a user at their first visit unless the window has a stored one."""
        user_counts = [
            F.count_if(F.col(counter) > 0).alias(audience)
            for audience, counter in AUDIENCES.items()
        ]
        position = F.col("place")
        is_new_user = (F.col("since_any") > position) & (
            F.col("until_old") >= self.n_buckets - position
        )
        return (
            visit_gaps.groupBy("bucket_time", *LEVEL, "since_any", "until_old")
            .agg(*counter_sums(), *user_counts)
            .withColumn("place", F.explode(F.lit(list(range(self.n_buckets)))))
            .withColumn(
                "window_start",
                shift_time("bucket_time", -position * seconds(self.width)),
            )
            .withColumns(
                {
                    name: F.when(is_new_user, F.col(name)).otherwise(0)
                    for name in AUDIENCES
                }
            )
            .select(event_date("window_start"), "window_start", *LEVEL, *MEASURES)
        )
