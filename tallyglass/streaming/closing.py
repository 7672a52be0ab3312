"""Streams that publish each 15-minute bucket once, when it closes.

A bucket closes when the warehouse load time, ``loaded_at``, passes 30 minutes after the bucket's start.
A watermark can't express this: it tracks ``event_time``, which a single skewed device clock can advance,
and the rows it drops depend on batch boundaries. These streams instead consume rows in
``loaded_at`` order and track load time themselves, so their results don't depend on batching.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import datetime, timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.functions.clock import (
    CLOSING_DELAY,
    bucket_start,
    event_bucket,
    event_date,
    is_on_time,
    loaded_before_close,
    shift_time,
)
from tallyglass.operators.metrics.measures import counter_sums, measure
from tallyglass.operators.metrics.slices import LEVEL, TOTAL, Slice, stack_levels
from tallyglass.periods import ALL_TIME, BUCKET, Period, from_epoch, floor_to_bucket
from tallyglass.session import run_concurrently
from tallyglass.sources.activity import COUNTERS, union_logs
from tallyglass.sources.journal import Journal
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.base import StreamJob
from tallyglass.streaming.progress import DueBuckets, Progress
from tallyglass.zones import UTC_ZONE, Zone

PublishCallback = Callable[[DueBuckets], None]


class BucketClosingStream(StreamJob):
    """Calls ``publish`` for the buckets each batch closes, oldest first, using the calendar of ``zone``.

    With multiple logs, the one furthest behind in load time closes buckets, so an idle log delays evaluations.
    ``max_wait`` caps that delay, measured in the other logs' load time. Buckets closed by this timeout may be
    missing rows from the idle log, and are listed by ``closed_early``.
    """

    needs = ("loaded_at",)

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        files_per_batch: int | None = None,
        max_wait: timedelta | None = None,
        recipient: str | None = None,
        zone: Zone = UTC_ZONE,
    ):
        super().__init__(warehouse, store, files_per_batch)
        self.max_wait = max_wait
        self.recipient = recipient
        self.zone = zone
        self._early, self._journal = f"{self.name}_closed_early", Journal(
            store, self.name
        )

    @property
    def progress(self) -> Progress:
        return Progress.resumed(self._journal.entry, self.zone)

    @abstractmethod
    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        """Save the batch data that ``publish`` needs. May be called again for the same batch after a restart."""

    @abstractmethod
    def publish(self, due: DueBuckets) -> None:
        """Write the results for the due buckets. May be called again for the same buckets after a restart."""

    def opens_date(self) -> Column:
        """Return a predicate for events that add their date to the calendar, so all its buckets are published."""
        return is_on_time()

    def is_loaded_on_its_date(self) -> Column:
        return self.zone.date("loaded_at") == self.zone.date("event_time")

    def rows(self) -> DataFrame:
        return union_logs(self.logs)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.progress.batch_id:
            return
        steps = (
            partial(step, batch_df, batch_id)
            for step in (self._progress_with, self.remember)
        )
        updated_progress, _ = run_concurrently(self.store.spark, *steps)
        self._close_by_clocks(updated_progress, self.publish)

    def finish(self) -> DataFrame:
        """Close all remaining buckets in the calendar and return the result."""
        self._advance(self.progress, ALL_TIME.end, ALL_TIME.end, self.publish)
        return self.result()

    def closed_early(self, *periods: Period) -> DataFrame:
        """Return the ``bucket_time`` of each bucket that closed before every log had caught up."""
        return self.store.read_periods(self._early, "bucket_time timestamp", *periods)

    def marked(self, df: DataFrame, *periods: Period) -> DataFrame:
        """Add a ``closed_early`` flag, limiting the lookup to ``periods`` if any are given."""
        closed_early_df = self.closed_early(*periods).withColumn(
            "closed_early", F.lit(True)
        )
        return df.join(closed_early_df, "bucket_time", "left").fillna(
            False, ["closed_early"]
        )

    def with_caveat(self, messages_df: DataFrame, due: DueBuckets) -> DataFrame:
        warning = F.when(
            F.col("closed_early"),
            "A log was silent, so this verdict may lack some of its rows.",
        )
        return self.marked(messages_df, *due.periods).withColumn(
            "message", F.concat_ws("\n", warning, "message")
        )

    def _progress_with(self, batch_df: DataFrame, batch_id: int) -> Progress:
        opens_date = F.bool_or(self.opens_date() & F.col("user_id").isNotNull())
        batch_stats = (
            batch_df.groupBy("log_name", self.zone.date())
            .agg(F.unix_seconds(F.max("loaded_at")), opens_date)
            .collect()
        )
        load_times = (
            (log_name, load_time) for log_name, _, load_time, _ in batch_stats
        )
        return self.progress.with_batch(
            batch_id, load_times, (day for _, day, _, is_open in batch_stats if is_open)
        )

    def _close_by_clocks(self, progress: Progress, publish: PublishCallback) -> None:
        load_times = [from_epoch(load_time) for load_time in progress.clocks.values()]
        complete_until = (
            _latest_closed_bucket_end(min(load_times))
            if len(load_times) == len(self.logs)
            else ALL_TIME.start
        )
        closed_until = complete_until
        if load_times and self.max_wait is not None:
            closed_until = max(
                complete_until,
                _latest_closed_bucket_end(max(load_times) - self.max_wait),
            )
        self._advance(progress, closed_until, complete_until, publish)

    def _advance(
        self,
        progress: Progress,
        closed_until: datetime,
        complete_until: datetime,
        publish: PublishCallback,
    ) -> None:
        """Publish the due buckets, recording progress only after publishing succeeds."""
        for due in progress.due(closed_until):
            early_buckets = replace(
                due, period=due.period.overlap(Period(complete_until, closed_until))
            )
            if early_buckets.periods:
                self.store.append_new(
                    self._early,
                    early_buckets.table(self.store.spark),
                    ["bucket_time"],
                    early_buckets.dates,
                )
            publish(due)
            progress = progress.after(due)
        self._journal.record(**asdict(progress))


class UserHistoryStream(BucketClosingStream):
    """Stores per-user activity for each bucket, including late arrivals, in a date-partitioned table.

    A batch reads back only the buckets that its evaluations compare, so older dates may be expired.
    """

    slices: Sequence[Slice] = (TOTAL,)

    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        summary_df = self._summarize(batch_df).withColumn("batch_id", F.lit(batch_id))
        self.store.replace_partitions(
            f"{self.name}_history", summary_df, ["event_date", "batch_id"]
        )

    def measures_at_close(
        self, due: DueBuckets, lag: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return per-level measures for the bucket ``lag`` before each due bucket, as of the due bucket's close."""
        periods = (period.earlier(lag) for period in due.periods)
        history_df = self.store.read_periods(
            f"{self.name}_history", self._history_schema, *periods
        )
        at_close_df = history_df.withColumn(
            "bucket_time", shift_time("bucket_time", lag)
        ).filter(loaded_before_close("bucket_time"))
        visits_df = stack_levels(
            at_close_df,
            ["bucket_time", "user_id", *COUNTERS],
            [slice_.name for slice_ in self.slices],
        )
        return measure(visits_df, "bucket_time", *LEVEL)

    @cached_property
    def _history_schema(self) -> StructType:
        return self._summarize(self.rows()).schema

    def _summarize(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate counters by event bucket, load-time bucket, user and slice levels.

        Buckets close on quarter hours of load time, so truncating ``loaded_at`` does not affect evaluations.
        """
        keys = (
            event_date(),
            event_bucket(),
            bucket_start("loaded_at").alias("loaded_at"),
            "user_id",
        )
        levels = [slice_.level() for slice_ in self.slices]
        return (
            df.filter("user_id IS NOT NULL")
            .groupBy(*keys, *levels)
            .agg(*counter_sums())
        )


def _latest_closed_bucket_end(load_time: datetime) -> datetime:
    """Return the end of the latest bucket that is closed at ``load_time``."""
    return floor_to_bucket(load_time - CLOSING_DELAY) + BUCKET
