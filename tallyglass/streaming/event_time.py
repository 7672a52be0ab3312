"""Monitoring for logs without a load time, where buckets must be closed by event time.

A bucket closes after the first batch with an event at least ``lateness`` past its end. Until then, its users are
held in the state of two chained window aggregations, which is emitted once and evicted when the watermark passes.
Late rows are stored and applied as corrections to the closed counts.

A single device clock that is far ahead closes all buckets up to its time and makes every earlier row late. No data is
lost, but the evaluations are unusable. For logs with ``loaded_at``, the streams in ``closing`` are the safer choice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import (
    CLOSING_DELAY,
    event_bucket,
    event_date,
    shift_time,
)
from tallyglass.operators.metrics.catalog import CATALOG, Metric
from tallyglass.operators.metrics.measures import (
    AUDIENCES,
    MEASURES,
    audience_counts,
    counter_sums,
)
from tallyglass.operators.metrics.rollup import ROLLUP_COUNTS, fill_buckets
from tallyglass.operators.monitoring.day_ago import (
    DAY_AGO_THRESHOLD,
    detect_day_ago_anomalies,
)
from tallyglass.operators.monitoring.notifications import format_day_ago_messages
from tallyglass.periods import (
    ALL_TIME,
    BUCKET,
    DAY,
    EPOCH,
    Period,
    dates_in,
    from_epoch,
    merge_periods,
    floor_to_bucket,
    seconds,
    to_epoch,
)
from tallyglass.session import create_local_df, materialize, run_concurrently
from tallyglass.sources import outbox
from tallyglass.sources.activity import COUNTERS, union_logs
from tallyglass.sources.incremental import VersionedTable, Revision
from tallyglass.sources.journal import Journal
from tallyglass.sources.schemas import FEED, MESSAGES
from tallyglass.sources.store import Store, Transaction
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.base import StreamJob
from tallyglass.streaming.progress import DueBuckets, Progress
from tallyglass.streaming.relay import Relay
from tallyglass.zones import UTC_ZONE, Zone

# Shift event times forward by whole days so that even the earliest device timestamp is after the initial watermark.
_EPOCH_SHIFT = EPOCH - ALL_TIME.start + DAY

_METRICS = [CATALOG[name] for name in (*ROLLUP_COUNTS, "ctr")]
_DAY_AGO_PREFIX = "day_ago_"
_VISITOR_KEY = ["bucket_time", "log_name", "user_id"]
_MEASURE_COLUMNS = ", ".join(f"{name} bigint" for name in MEASURES)
_VISIT_COLUMNS = ", ".join(
    ["clock timestamp", *(f"{name} bigint" for name in ("user_id", *COUNTERS))]
)
_EVALUATION_COLUMNS = "bucket_time timestamp, business_date date, metric string, live_value double, day_ago_value double, is_alert int"


class EventTimeMonitor(StreamJob):
    """Evaluates six metrics day over day as each bucket closes, and maintains a rollup corrected for late rows.

    The logs need only ``event_time``, ``user_id`` and the feed's ``action``. For each date in ``zone`` that has
    an event, every bucket is evaluated once, using the rows received by the time it closed.
    """

    name = "event_time_verdicts"
    log_names = (FEED, MESSAGES)

    _LATE_ROWS, _VISITORS = "event_time_late_rows", "event_time_visitors"
    # Closed counts and their corrections. ``known_from`` is the first bucket whose evaluation can see the row.
    _COUNTS = "event_time_counts"
    _ROLLUP = VersionedTable(
        "event_time_rollup", f"bucket_time timestamp, {_MEASURE_COLUMNS}", "event_date"
    )

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        files_per_batch: int | None = None,
        lateness: timedelta = CLOSING_DELAY - BUCKET,
        zone: Zone = UTC_ZONE,
        threshold: float = DAY_AGO_THRESHOLD,
        recipient: str | None = None,
    ):
        if lateness < timedelta(0) or lateness.microseconds:
            raise ValueError(
                f"the lateness must be a whole number of seconds from 0, not {lateness}"
            )
        super().__init__(warehouse, store, files_per_batch)
        self.lateness = lateness
        self.zone = zone
        self.threshold = threshold
        self.recipient = recipient
        self._journal = Journal(store, self.name)
        self._open_buckets = Relay(store, "event_time_open", lateness)

    @property
    def progress(self) -> Progress:
        return Progress.resumed(self._journal.entry, self.zone)

    def rows(self) -> DataFrame:
        return union_logs(self.logs)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.progress.batch_id:
            self._take(batch_df, batch_id)
        self.repair()

    def finish(self) -> DataFrame:
        """Close all remaining buckets in the calendar and return the result."""
        if pending := self.progress.due(ALL_TIME.end):
            final_progress = self.progress.with_batch(
                self.progress.batch_id,
                [_closed_until_entry(pending[-1].period.end)],
                [],
            )
            self._close(
                create_local_df(self.store.spark, [], _VISIT_COLUMNS),
                final_progress,
                step=2 * final_progress.batch_id + 1,
            )
            self._advance(final_progress, [])
        self.repair()
        return self.result()

    def repair(self) -> None:
        """Recompute the rollup for dates with newly closed buckets or late rows since the last repair."""
        revision = Revision(self.store, self._ROLLUP.name)
        changes = self._journal.entry.get("changes", {})
        if stale_dates := [
            day
            for day, change_id in changes.items()
            if change_id > revision.note("last_change", 0)
        ]:
            counts_df = self.store.read_partitions(
                self._COUNTS, self._ROLLUP.schema, "event_date", stale_dates
            )
            revision.replace(
                self._ROLLUP,
                stale_dates,
                _sum_by_bucket(counts_df).select("*", event_date("bucket_time")),
            )
            revision.commit(last_change=max(changes.values()))

    def rollup(self) -> DataFrame:
        """Return the measures for each non-empty closed bucket, including all late rows."""
        return Revision(self.store, self._ROLLUP.name).read(self._ROLLUP)

    def verdicts(self) -> DataFrame:
        return self.store.committed().read(self.name, _EVALUATION_COLUMNS)

    def late_rows(self) -> DataFrame:
        """Return the rows from both logs that arrived after their buckets closed, with their ``log_name``."""
        return self.store.read(self._LATE_ROWS, self.rows().drop(*COUNTERS).schema)

    def result(self) -> DataFrame:
        """Return each evaluation joined with its metric's current, corrected ``value``."""
        evaluations_df = self.verdicts()
        corrected_df = fill_buckets(
            self.rollup(), evaluations_df.select("bucket_time").distinct()
        )
        joined_df = evaluations_df.join(
            _to_metrics(corrected_df, value=Metric.value_sql), ["bucket_time", "metric"]
        )
        return joined_df.select(
            *evaluations_df.columns[:3], "value", *evaluations_df.columns[3:]
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        visits = materialize(
            batch_df.filter("user_id IS NOT NULL")
            .groupBy(event_bucket(), "log_name", "user_id")
            .agg(*counter_sums(), F.max("event_time").alias("clock"))
        )
        max_times_df = (
            visits.groupBy("bucket_time")
            .agg(F.unix_seconds(F.max("clock")))
            .drop("bucket_time")
        )
        max_times = [from_epoch(max_time) for (max_time,) in max_times_df.collect()]
        watermarks = (
            _closed_until_entry(floor_to_bucket(time - self.lateness))
            for time in max_times
        )
        updated_progress = self.progress.with_batch(
            batch_id, watermarks, set(map(self.zone.date_of, max_times))
        )

        closed_period = Period.until(_get_closed_until(self.progress))
        late_periods = merge_periods(
            Period.of_bucket(floor_to_bucket(time))
            for time in max_times
            if time < closed_period.end
        )
        on_time_df = visits.filter(~closed_period.contains("bucket_time")).select(
            "clock", "user_id", *COUNTERS
        )
        visitors_df = visits.select(
            *_VISITOR_KEY, event_date("bucket_time"), F.lit(batch_id).alias("batch_id")
        )
        late_df = (
            batch_df.filter(closed_period.contains("event_time"))
            .drop(*COUNTERS)
            .withColumn("batch_id", F.lit(batch_id))
        )
        run_concurrently(
            self.store.spark,
            partial(self._close, on_time_df, updated_progress, step=2 * batch_id),
            partial(self._correct, visits, late_periods, closed_period.end, batch_id),
            partial(
                self.store.replace_partitions,
                self._VISITORS,
                visitors_df,
                ["event_date", "batch_id"],
                _VISITOR_KEY,
            ),
            partial(
                self.store.replace_partitions, self._LATE_ROWS, late_df, ["batch_id"]
            ),
        )
        self._advance(updated_progress, dates_in(late_periods))

    def _close(self, visits: DataFrame, progress: Progress, step: int) -> None:
        def write_closed_counts(closed_df: DataFrame, batch_id: int) -> None:
            self._keep_counts(
                closed_df.withColumn("known_from", F.col("bucket_time")),
                f"closing-{batch_id}",
            )

        shifted_df = visits.withColumn("clock", shift_time("clock", _EPOCH_SHIFT))
        watermark = to_epoch(_get_closed_until(progress))
        self._open_buckets.pass_on(
            step,
            shifted_df,
            watermark + seconds(_EPOCH_SHIFT),
            _aggregate_closed_buckets,
            write_closed_counts,
        )

    def _correct(
        self,
        visits: DataFrame,
        late_periods: Sequence[Period],
        closed_until: datetime,
        batch_id: int,
    ) -> None:
        """Write corrections for late rows. All add to the counters, but only users new to a bucket add to user counts."""
        if not late_periods:
            return
        schema = (
            "bucket_time timestamp, log_name string, user_id bigint, batch_id bigint"
        )
        seen_df = self.store.read_periods(self._VISITORS, schema, *late_periods).filter(
            F.col("batch_id") < batch_id
        )
        keys_match = reduce(
            and_,
            [
                F.col(f"seen.{key}") == F.col(f"late.{key}").outer()
                for key in _VISITOR_KEY
            ],
        )
        late_visits_df = visits.filter(
            Period.until(closed_until).contains("bucket_time")
        ).alias("late")
        flagged_df = late_visits_df.withColumn(
            "is_new", ~seen_df.alias("seen").filter(keys_match).exists()
        )
        new_user_flags = {
            name: F.expr(f"int(is_new AND {counter} > 0)")
            for name, counter in AUDIENCES.items()
        }
        corrections_df = _sum_by_bucket(flagged_df.withColumns(new_user_flags))
        known_from = F.timestamp_seconds(F.lit(to_epoch(closed_until)))
        self._keep_counts(
            corrections_df.withColumn("known_from", known_from), f"late-{batch_id}"
        )

    def _keep_counts(self, counts_df: DataFrame, origin: str) -> None:
        output_df = counts_df.select(
            "*", event_date("bucket_time"), F.lit(origin).alias("origin")
        )
        self.store.replace_partitions(self._COUNTS, output_df, ["event_date", "origin"])

    def _advance(self, progress: Progress, changed_dates: list[date]) -> None:
        """Publish the due buckets, recording progress only after publishing succeeds."""
        for due in progress.due(_get_closed_until(progress)):
            self._publish(due)
            progress, changed_dates = progress.after(due), changed_dates + due.dates
        changes = self._journal.entry.get("changes", {})
        change_id = 1 + max(changes.values(), default=0)
        self._journal.record(
            **asdict(progress),
            changes=changes | {str(day): change_id for day in changed_dates},
        )

    def _publish(self, due: DueBuckets) -> None:
        """Evaluate the due buckets and commit the results and alert messages atomically.

        A date added to the calendar after its buckets closed is still evaluated as of their close.
        """
        measures_df = fill_buckets(
            self._known_at_close(due), due.table(self.store.spark)
        )
        comparison_df = _to_metrics(
            measures_df, value=Metric.value_sql, day_ago_value=_day_ago_sql
        )
        flagged_df = materialize(
            detect_day_ago_anomalies(comparison_df, self.threshold)
        )
        evaluations_df = flagged_df.withColumn(
            "business_date", self.zone.date("bucket_time")
        )
        messages_df = format_day_ago_messages(flagged_df, self.zone)

        def append_results(store: Transaction) -> None:
            output_df = evaluations_df.withColumnRenamed("value", "live_value")
            store.append_new(self.name, output_df, ["bucket_time", "metric"], due.dates)
            outbox.enqueue_messages(
                store,
                "event_time_alert",
                messages_df,
                ["metric"],
                self.recipient,
                due.dates,
            )

        Transaction(self.store, append_results).commit()

    def _known_at_close(self, due: DueBuckets) -> DataFrame:
        """Return the current and day-ago measures for each due bucket, as of the due bucket's close."""
        schema = f"{self._ROLLUP.schema}, known_from timestamp"
        periods = merge_periods(
            [*due.periods, *(period.earlier(DAY) for period in due.periods)]
        )
        counts_df = self.store.read_periods(self._COUNTS, schema, *periods)
        lag_by_prefix = {"": 0, _DAY_AGO_PREFIX: seconds(DAY)}
        exploded_df = counts_df.withColumn(
            "age", F.explode(F.lit(list(lag_by_prefix.values())))
        )
        shifted_df = exploded_df.withColumn(
            "bucket_time", shift_time("bucket_time", F.col("age"))
        )
        sum_exprs = [
            F.expr(f"sum(if(age = {lag}, {name}, 0)) AS {prefix}{name}")
            for prefix, lag in lag_by_prefix.items()
            for name in MEASURES
        ]
        return (
            shifted_df.filter("known_from <= bucket_time")
            .groupBy("bucket_time")
            .agg(*sum_exprs)
        )


def _aggregate_closed_buckets(visits: DataFrame) -> DataFrame:
    """Aggregate by window and user, then by window, because streaming does not support distinct counts."""
    window_duration = f"{seconds(BUCKET)} seconds"
    return (
        visits.groupBy(F.window("clock", window_duration), "user_id")
        .agg(*counter_sums())
        .groupBy(F.window("window", window_duration))
        .agg(*counter_sums(), *audience_counts())
        .select(
            shift_time("window.start", -_EPOCH_SHIFT).alias("bucket_time"),
            *COUNTERS,
            *AUDIENCES,
        )
        .dropna()
    )


def _sum_by_bucket(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("bucket_time").agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )


def _to_metrics(
    measures_df: DataFrame, **sql_builders: Callable[[Metric], str]
) -> DataFrame:
    """Unpivot to one row per bucket and metric, with one value column per entry in ``sql_builders``."""
    struct_exprs = [
        f"struct('{m.name}' AS metric, {', '.join(f'{build_sql(m)} AS {name}' for name, build_sql in sql_builders.items())})"
        for m in _METRICS
    ]
    return measures_df.selectExpr(
        "bucket_time", f"inline(array({', '.join(struct_exprs)}))"
    )


def _day_ago_sql(metric: Metric) -> str:
    return f"if({metric.has_events_sql(_DAY_AGO_PREFIX)}, {metric.value_sql(_DAY_AGO_PREFIX)}, null)"


def _closed_until_entry(closed_until: datetime) -> tuple[str, int]:
    return "closed_until", to_epoch(closed_until)


def _get_closed_until(progress: Progress) -> datetime:
    return from_epoch(progress.clocks.get("closed_until", to_epoch(ALL_TIME.start)))
