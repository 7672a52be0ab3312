"""Streaming two-baseline monitor for catalog metrics and custom formulas."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.operators.monitoring.baselines import QUIET_PERIOD, monitored_periods
from tallyglass.operators.monitoring.cooldown import COOLDOWN
from tallyglass.operators.monitoring.monitors import evaluate_thresholds, to_log_rows
from tallyglass.operators.monitoring.notifications import route_alerts
from tallyglass.operators.monitoring.summaries import (
    SUMMARY_SCHEMA,
    SummaryPart,
    SummarizedMetrics,
    summarize,
)
from tallyglass.operators.monitoring.watch_list import (
    STANDARD_MONITORS,
    Monitor,
    WatchList,
)
from tallyglass.operators.monitoring.windows import required_periods, seasonal_offsets
from tallyglass.periods import ALL_TIME, DAY, Period, from_epoch, merge_periods
from tallyglass.session import create_local_df, materialize, run_concurrently
from tallyglass.sources import outbox
from tallyglass.sources.activity import to_activity
from tallyglass.sources.alert_log import SERIES_KEY, AlertLog
from tallyglass.sources.journal import Journal
from tallyglass.sources.schemas import ALERT_OWNERS, CHART_LINKS, FEED, MESSAGES
from tallyglass.sources.store import Store, Transaction
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.closing import BucketClosingStream
from tallyglass.streaming.progress import DueBuckets


class FormulaHistory:
    """Stored summaries for a set of parts, versioned by part definition.

    Each time a definition is added, it gets a new ID and is backfilled from historical events. Rows with other
    IDs are ignored. A formula that is changed, or removed and later restored, therefore never reads stale
    or incomplete summaries, while unchanged formulas keep their history.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        parts: Sequence[SummaryPart],
        loader: Callable[[], DataFrame | None],
    ):
        self._store = store
        self._table = name
        self._parts = parts
        self._past = loader

    @cached_property
    def numbers(self) -> dict[SummaryPart, int]:
        journal = Journal(self._store, self._table)
        active_parts = {part.definition: part for part in self._parts}
        next_id = journal.entry.get("n_numbers", 0)
        part_ids = {
            defn: part_id
            for defn, part_id in journal.entry.get("numbers", {}).items()
            if defn in active_parts
        }
        if new_parts := dict(
            enumerate(
                (part for defn, part in active_parts.items() if defn not in part_ids),
                next_id,
            )
        ):
            journal.record(n_numbers=next_id + len(new_parts))
            if (activity_df := self._past()) is not None:
                self._write(activity_df, new_parts, f"backfill-{next_id}")
        part_ids |= {part.definition: part_id for part_id, part in new_parts.items()}
        journal.record(numbers=part_ids)
        return {part: part_ids[part.definition] for part in self._parts}

    def add(self, df: DataFrame, batch_id: int, n_events: int | None = None) -> None:
        """Summarize and store a batch of activity. Pass ``n_events`` to avoid an extra scan to count it."""
        self._write(
            df,
            {part_id: part for part, part_id in self.numbers.items()},
            f"batch-{batch_id}",
            n_events,
        )

    def read(self, periods: Sequence[Period]) -> DataFrame:
        is_current = F.col("part").isin(list(self.numbers.values()))
        return self._store.read_periods(self._table, SUMMARY_SCHEMA, *periods).filter(
            is_current
        )

    def _write(
        self,
        df: DataFrame,
        parts: Mapping[int, SummaryPart],
        origin: str,
        n_events: int | None = None,
    ) -> None:
        n_events = df.count() if n_events is None else n_events
        summaries_df = summarize(df, parts, n_events)
        output_df = summaries_df.select(
            "*", event_date("bucket_time"), F.lit(origin).alias("origin")
        )
        self._store.replace_partitions(
            self._table, output_df, ["event_date", "origin"], ["bucket_time"], n_events
        )


class MonitorStream(BucketClosingStream):
    """Evaluates the monitored series as each bucket closes. Its alert log preserves cooldowns across restarts.

    Monitors may change across restarts. Logged verdicts are kept, and baselines for new formulas are backfilled from
    the events still in the warehouse. Messages include chart links and owner mentions if those tables are provided.
    """

    name = "live_alert_log"
    log_names = (FEED, MESSAGES)

    _FILES = f"{name}_files"

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        monitors: Sequence[Monitor] | WatchList = STANDARD_MONITORS,
        cooldown: timedelta = COOLDOWN,
        owners: DataFrame | None = None,
        links: DataFrame | None = None,
        **options,
    ):
        super().__init__(warehouse, store, **options)
        self.watch = (
            WatchList.of(store.spark, monitors).checked_on(self.logs).by_series()
        )
        if not self.watch.pairs:
            raise ValueError("there is no series to watch")
        self.warehouse, self.cooldown, self.metrics = (
            warehouse,
            cooldown,
            SummarizedMetrics(self.watch),
        )
        self.owners = (
            create_local_df(store.spark, [], ALERT_OWNERS.ddl)
            if owners is None
            else owners
        )
        self.links = (
            create_local_df(store.spark, [], CHART_LINKS.ddl)
            if links is None
            else links
        )
        self.log = AlertLog(store, self.name)
        self.history = FormulaHistory(
            store, f"{self.name}_summaries", self.metrics.parts, self._past_activity
        )

    @classmethod
    def with_routing(
        cls, warehouse: Warehouse, store: Store, **options
    ) -> MonitorStream:
        """Create a monitor that uses the warehouse's alert owner and chart link tables, where they exist."""
        owners = warehouse.table_or_empty(ALERT_OWNERS)
        links = warehouse.table_or_empty(CHART_LINKS)
        return cls(warehouse, store, owners=owners, links=links, **options)

    def opens_date(self) -> Column:
        return self.is_loaded_on_its_date()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch, collecting its input files, event count, clocks and dates in a single scan."""
        if batch_id <= self.progress.batch_id:
            return
        stats_df = materialize(self._outline(batch_df)).coalesce(1)
        n_events = stats_df.agg(F.sum("n_events")).first()[0] or 0
        files_df = (
            stats_df.select("file").distinct().withColumn("batch_id", F.lit(batch_id))
        )
        new_progress, *_ = run_concurrently(
            self.store.spark,
            partial(self._progress_with, stats_df, batch_id),
            partial(self.store.replace_partitions, self._FILES, files_df, ["batch_id"]),
            partial(self.remember, batch_df, batch_id, n_events),
        )
        self._close_by_clocks(new_progress, self.publish)

    def remember(
        self, batch_df: DataFrame, batch_id: int, n_events: int | None = None
    ) -> None:
        self.history.add(batch_df.filter("user_id IS NOT NULL"), batch_id, n_events)

    def publish(self, due: DueBuckets) -> None:
        if not (periods := monitored_periods(due.days, self.zone, due.period)):
            return
        evaluations_df = materialize(
            evaluate_thresholds(
                self._values(merge_periods(periods, across=QUIET_PERIOD)),
                self.watch,
                periods,
            )
        )
        recent_log_df = self.log.read(
            Period(due.period.start - self.cooldown, due.period.start)
        )
        log_df = materialize(to_log_rows(evaluations_df, recent_log_df, self.cooldown))
        Transaction(self.store, partial(self._log_and_send, log_df, due)).commit()

    def result(self) -> DataFrame:
        """Return the alert log, with ``closed_early`` flagging verdicts made before every event log caught up."""
        return self.marked(self.log.read())

    def _outline(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate by file, event date and load date, preserving the batch's effect on clocks and opened dates."""
        date_cols = self.zone.date("event_time").alias("happened_on"), self.zone.date(
            "loaded_at"
        ).alias("loaded_on")
        max_cols = [
            F.max(name).alias(name) for name in ("event_time", "loaded_at", "user_id")
        ]
        grouped = batch_df.withColumn("file", F.input_file_name()).groupBy(
            "file", "log_name", *date_cols
        )
        return grouped.agg(*max_cols, F.count("user_id").alias("n_events"))

    def _values(self, judged: Sequence[Period]) -> DataFrame:
        read_periods = merge_periods(
            period for target in judged for period in required_periods(target)
        )
        summaries_df = self.history.read(read_periods)
        if any(slice_.levels is None for slice_ in self.watch.slices):
            levels_df = broadcast_if_small(
                self.watch.measured().select("group_level"), self.watch.weight
            )
            summaries_df = summaries_df.join(levels_df, "group_level", "left_semi")
        load_activity = partial(self.warehouse.activity, *read_periods)
        return self.metrics.values_at_close(
            summaries_df, self.history.numbers, load_activity, judged
        )

    def _log_and_send(
        self, log_df: DataFrame, due: DueBuckets, store: Transaction
    ) -> None:
        AlertLog(store, self.name).append_distinct(log_df, due.dates)
        alerts_df = AlertLog(store.added, self.name).read().filter("is_alert = 1")
        messages = self.with_caveat(
            route_alerts(alerts_df, self.owners, self.links), due
        )
        outbox.enqueue_messages(
            store,
            "seasonal_stream_alert",
            messages,
            SERIES_KEY,
            self.recipient,
            due.dates,
        )

    def _past_activity(self) -> DataFrame | None:
        """Return exactly the events of completed batches, within the lookback that future evaluations need."""
        progress, since = self.progress, ALL_TIME.start
        if not progress.clocks:
            return None
        if len(progress.clocks) == len(self.logs):
            # The date of the earliest clock may still be added to the calendar.
            pending_starts = (due.period.start for due in progress.due(ALL_TIME.end))
            since = min(
                [from_epoch(min(progress.clocks.values())) - DAY, *pending_starts]
            )
        read_period = Period(since, ALL_TIME.end).reaching_back(
            max(offset.age for offset in seasonal_offsets())
        )
        files_df = self.store.read(self._FILES, "file string, batch_id bigint").filter(
            f"batch_id <= {progress.batch_id}"
        )
        logs = {
            log_name: self.warehouse.log(log_name, read_period)
            .filter(F.unix_seconds("loaded_at") <= progress.clocks.get(log_name))
            .select(*stream_df.columns, F.input_file_name().alias("file"))
            for log_name, stream_df in self.logs.items()
        }
        return to_activity(logs).join(files_df, "file", "left_semi")
