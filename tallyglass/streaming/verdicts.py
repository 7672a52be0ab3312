"""Streams that publish feed counts, IQR verdicts and day-over-day verdicts as each bucket closes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import is_on_time
from tallyglass.operators.metrics.catalog import FEED_COUNTS
from tallyglass.operators.metrics.rollup import fill_buckets, to_series
from tallyglass.operators.metrics.slices import LEVEL, MONITORED_SLICES
from tallyglass.operators.monitoring.day_ago import (
    DAY_AGO_THRESHOLD,
    detect_day_ago_anomalies,
)
from tallyglass.operators.monitoring.iqr import IqrDetector
from tallyglass.operators.monitoring.notifications import (
    format_day_ago_messages,
    format_iqr_messages,
)
from tallyglass.periods import DAY, Period, within
from tallyglass.session import materialize
from tallyglass.sources import outbox
from tallyglass.sources.schemas import FEED
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.closing import UserHistoryStream
from tallyglass.streaming.progress import DueBuckets


class ClosedBucketStream(UserHistoryStream):
    """Publishes on-time feed counts per bucket and monitored level. Late rows are stored separately for repair."""

    name = "closed_buckets"
    slices = MONITORED_SLICES
    needs = ("loaded_at", "os")

    _LATE_ROWS = "late_feed_rows"
    _COLUMNS = (
        "bucket_time timestamp, slice string, group_level string, users_feed bigint, "
        "likes bigint, views bigint"
    )

    def remember(self, batch_df: DataFrame, batch_id: int) -> None:
        super().remember(batch_df, batch_id)
        # An out-of-order row can also arrive after its bucket is published. Treat it as late so it isn't lost.
        is_bucket_published = within("event_time", self.progress.published_periods())
        late_df = batch_df.filter(~is_on_time() | is_bucket_published).select(
            *self.logs[FEED].columns
        )
        output_df = late_df.withColumn("batch_id", F.lit(batch_id))
        self.store.replace_partitions(self._LATE_ROWS, output_df, ["batch_id"])

    def publish(self, due: DueBuckets) -> None:
        key_cols = ["bucket_time", *LEVEL]
        counts_df = self.measures_at_close(due).select(*key_cols, *FEED_COUNTS)
        self.store.append_new(self.name, counts_df, key_cols, due.dates)

    def result(self) -> DataFrame:
        return self.store.committed().read(self.name, self._COLUMNS)

    def late_rows(self) -> DataFrame:
        return self.store.read(self._LATE_ROWS, self.logs[FEED].schema)


class IqrStream(UserHistoryStream):
    """Runs the interquartile range (IQR) detector on each feed bucket as it closes, including empty buckets."""

    name = "iqr_verdicts"

    _COLUMNS = (
        "bucket_time timestamp, metric string, value bigint, lower_bound double, "
        "upper_bound double, is_alert int"
    )

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        detector: IqrDetector = IqrDetector(),
        **options,
    ):
        super().__init__(warehouse, store, **options)
        self.detector = detector

    def publish(self, due: DueBuckets) -> None:
        current_df = to_series(
            fill_buckets(self.measures_at_close(due), due.table(self.store.spark)),
            FEED_COUNTS,
        )
        lookback_period = Period(
            due.period.start - self.detector.memory, due.period.start
        )
        history_df = self.store.read_periods(
            self.name, current_df.schema, lookback_period
        )
        evaluations_df = self.detector.judge(history_df.unionByName(current_df))
        verdicts_df = materialize(
            evaluations_df.filter(due.period.contains("bucket_time"))
        )
        self.store.append_new(
            self.name, verdicts_df, ["bucket_time", "metric"], due.dates
        )
        messages = format_iqr_messages(verdicts_df, self.zone)
        outbox.enqueue_messages(
            self.store,
            "iqr_stream_alert",
            messages,
            ["metric"],
            self.recipient,
            due.dates,
        )

    def result(self) -> DataFrame:
        return self.store.committed().read(self.name, self._COLUMNS)


class DayAgoStream(UserHistoryStream):
    """Compares each closing bucket's feed user count with the same bucket one day earlier.

    Late rows count toward the next day's baseline, but never change their own bucket's verdict.
    """

    name = "day_ago_verdicts"

    _COLUMNS = "bucket_time timestamp, value bigint, day_ago_value bigint, deviation double, is_alert int"

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        threshold: float = DAY_AGO_THRESHOLD,
        **options,
    ):
        super().__init__(warehouse, store, **options)
        self.threshold = threshold

    def opens_date(self) -> Column:
        return self.is_loaded_on_its_date()

    def publish(self, due: DueBuckets) -> None:
        current_df = fill_buckets(
            self.measures_at_close(due), due.table(self.store.spark)
        )
        day_ago_df = self.measures_at_close(due, DAY)
        comparison_df = to_series(current_df, ["users_feed"]).join(
            day_ago_df.selectExpr("bucket_time", "users_feed AS day_ago_value"),
            "bucket_time",
            "left",
        )
        verdicts_df = materialize(
            detect_day_ago_anomalies(comparison_df, self.threshold)
        )
        self.store.append_new(self.name, verdicts_df, ["bucket_time"], due.dates)
        messages = format_day_ago_messages(verdicts_df, self.zone)
        outbox.enqueue_messages(
            self.store,
            "day_ago_stream_alert",
            messages,
            ["metric"],
            self.recipient,
            due.dates,
        )

    def result(self) -> DataFrame:
        return self.store.committed().read(self.name, self._COLUMNS)
