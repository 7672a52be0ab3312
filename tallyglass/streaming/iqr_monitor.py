"""Streaming interquartile range (IQR) anomaly detection over any number of dynamically discovered series."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_bucket, is_on_time
from tallyglass.operators.metrics.catalog import CATALOG
from tallyglass.operators.metrics.formulas import check_formulas
from tallyglass.operators.metrics.measures import counter_sums, measure
from tallyglass.operators.metrics.rollup import ROLLUP_METRICS, with_ctr_pct
from tallyglass.operators.metrics.slices import CITY, LEVEL, TOTAL, Slice, stack_levels
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.live_iqr import IqrStep
from tallyglass.operators.monitoring.notifications import format_iqr_messages
from tallyglass.periods import ALL_TIME, BUCKET, within
from tallyglass.session import materialize
from tallyglass.sources import outbox
from tallyglass.sources.activity import COUNTERS, to_activity
from tallyglass.sources.alert_log import EVALUATION_KEY, SERIES_KEY
from tallyglass.sources.incremental import VersionedTable, Revision
from tallyglass.sources.store import Store, Transaction
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.closing import BucketClosingStream
from tallyglass.streaming.progress import DueBuckets
from tallyglass.streaming.relay import Relay

logger = logging.getLogger(__name__)

_KNOWN_METRICS = CATALOG | {"ctr_pct": CATALOG["ctr"]}
_VISIT_COLUMNS = (
    "bucket_time timestamp, slice string, group_level string, "
    + ", ".join(f"{name} bigint" for name in ("user_id", *COUNTERS))
)
_ALERT_COLUMNS = (
    "bucket_time timestamp, business_date date, slice string, group_level string, metric string, value double, "
    "lower_bound double, upper_bound double"
)


class IqrMonitor(BucketClosingStream):
    """Evaluates each metric per level as buckets close, including empty buckets, and stores the alerts.

    Slices without explicit levels discover them from the data. State is limited to the users in open buckets
    and a few values per active series, so it does not grow over time. Late rows are ignored.
    The state depends on the metrics, slices and detector window, so these cannot change across restarts.
    """

    name = "iqr_alerts"

    _OPEN = VersionedTable(f"{name}_open", _VISIT_COLUMNS, "stage")

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        metrics: Sequence[str] = ROLLUP_METRICS,
        slices: Sequence[Slice] = (TOTAL, CITY),
        detector: IqrDetector = IqrDetector(),
        **options,
    ):
        if unknown := [name for name in metrics if name not in _KNOWN_METRICS]:
            raise ValueError(
                f"unknown metric {unknown[0]!r}; choose from {', '.join(_KNOWN_METRICS)}"
            )
        self.metrics = {name: _KNOWN_METRICS[name] for name in sorted(metrics)}
        self.log_names = tuple(
            sorted({metric.log_name for metric in self.metrics.values()})
        )
        super().__init__(warehouse, store, **options)
        for log_name, log_df in self.logs.items():
            check_formulas(to_activity({log_name: log_df}), [], slices)
        self.slices, self.detector = slices, detector
        self._levels = [f"level_{i}" for i in range(len(slices))]
        self._series = Relay(store, f"{self.name}_series")
        self._settings = repr((*self.metrics, *slices, detector.window))
        if (
            stored_settings := self._revision().note("settings", self._settings)
        ) != self._settings:
            raise ValueError(
                f"this store watches {stored_settings}; other settings need a store of their own"
            )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate the buckets this batch closes directly from its aggregates, and persist only open-bucket users.

        User state is written last, so a batch retried after a failure reads the same state as the first attempt.
        """
        agg_df = materialize(self._sum_batch(batch_df))
        if batch_id > self.progress.batch_id:
            self._revision().commit(settings=self._settings)
            evaluate = partial(self._judge, self._visits_with(agg_df, batch_id))
            self._close_by_clocks(self._progress_with(agg_df, batch_id), evaluate)
        self.remember(agg_df, batch_id)

    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        """Persist the users of buckets that are still open. ``batch_df`` must already be aggregated."""
        revision = self._revision()
        if batch_id <= revision.note("batch_id", -1):
            return
        is_open = ~within("bucket_time", self.progress.published_periods())
        open_visits_df = self._visits_with(batch_df, batch_id).where(is_open)
        revision.replace(
            self._OPEN, ["open"], open_visits_df.withColumn("stage", F.lit("open"))
        )
        revision.commit(batch_id=batch_id)

    def publish(self, due: DueBuckets) -> None:
        self._judge(self._revision().read(self._OPEN), due)

    def result(self) -> DataFrame:
        return self.store.committed().read(self.name, _ALERT_COLUMNS)

    def _sum_batch(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate by log, bucket, user and levels, with the bucket as ``event_time`` and the latest ``loaded_at``.

        Late rows and rows without a user only advance their log's clock, so they collapse into one null-user row.
        """
        is_counted = F.col("user_id").isNotNull() & is_on_time()
        levels = {
            name: slice_.level()
            for name, slice_ in zip(self._levels, self.slices, strict=True)
        }
        keys = {"event_time": event_bucket(), "user_id": F.col("user_id"), **levels}
        grouped = batch_df.groupBy(
            "log_name",
            *[F.when(is_counted, key).alias(name) for name, key in keys.items()],
        )
        return grouped.agg(*counter_sums(), F.max("loaded_at").alias("loaded_at"))

    def _visits_with(self, agg_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored visits, unioned with this batch's visits unless they are already persisted."""
        revision = self._revision()
        stored_df = revision.read(self._OPEN)
        if batch_id <= revision.note("batch_id", -1):
            return stored_df
        users_df = agg_df.where("user_id IS NOT NULL").withColumnRenamed(
            "event_time", "bucket_time"
        )
        levels = [
            F.col(name).alias(slice_.name)
            for name, slice_ in zip(self._levels, self.slices, strict=True)
        ]
        return stored_df.unionByName(
            stack_levels(users_df, ["bucket_time", "user_id", *COUNTERS], levels)
        )

    def _judge(self, visits_df: DataFrame, due: DueBuckets) -> None:
        # The logical clock advances one second per bucket, which keeps any date within the pandas timestamp range.
        bucket_index = (due.period.end - ALL_TIME.start) // BUCKET
        if self._series.has_passed(bucket_index):
            logger.warning(
                "rows of %s came out of load order, after later dates were judged",
                due.days[0],
            )
            return
        visits_df = visits_df.where(within("bucket_time", due.periods))
        values = [
            F.expr(m.value_sql() if name in CATALOG else name).alias(name)
            for name, m in self.metrics.items()
        ]
        clock = F.timestamp_seconds(F.lit(bucket_index)).alias("clock")
        agg_df = with_ctr_pct(measure(visits_df, "bucket_time", *LEVEL)).select(
            "bucket_time", *LEVEL, *values, clock
        )

        fill_values = {
            name: math.nan if metric.is_ratio else 0.0
            for name, metric in self.metrics.items()
        }
        step = IqrStep.of(
            self.detector, fill_values, due.periods, self.progress.published_periods()
        )
        query = partial(step.alerts, watermark_ms=1000 * bucket_index)
        self._series.pass_on(
            bucket_index,
            agg_df,
            bucket_index,
            query,
            lambda alerts_df, _: self._send(alerts_df, due),
        )

    def _send(self, alerts_df: DataFrame, due: DueBuckets) -> None:
        alerts_df = materialize(alerts_df).withColumn(
            "business_date", self.zone.date("bucket_time")
        )

        def write_alerts(store: Transaction) -> None:
            messages = self.with_caveat(
                format_iqr_messages(
                    alerts_df.withColumn("is_alert", F.lit(1)), self.zone
                ),
                due,
            )
            store.append_new(self.name, alerts_df, EVALUATION_KEY, due.dates)
            outbox.enqueue_messages(
                store,
                "iqr_monitor_alert",
                messages,
                SERIES_KEY,
                self.recipient,
                due.dates,
            )

        if not alerts_df.isEmpty():
            Transaction(self.store, write_alerts).commit()

    def _revision(self) -> Revision:
        return Revision(self.store, self._OPEN.name)
