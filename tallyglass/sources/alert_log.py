"""Persistent log of all monitor evaluations, whether or not they triggered an alert."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.periods import Period, from_epoch
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.schemas import ALERTS_LOG
from tallyglass.sources.store import Store

SERIES_KEY = ("slice", "group_level", "metric")
EVALUATION_KEY = ("bucket_time", *SERIES_KEY)


class AlertLog:
    """An append-only table with one row per series and bucket, partitioned by date.

    Concurrent runs are supported. The ``written_by`` column records which ``writer`` inserted each row.
    """

    def __init__(
        self, store: Store, table: str = "alert_log", writer: str | None = None
    ):
        self.store = store
        self.table = table
        self._columns = [
            *ALERTS_LOG.columns,
            F.lit(writer).cast("string").alias("written_by"),
        ]

    def append(self, evaluations: DataFrame) -> None:
        """Deduplicate by key, preferring rows that triggered an alert, and insert the rows with new keys."""
        ALERTS_LOG.check(evaluations)
        detail_cols = [
            c for c in ALERTS_LOG.columns if c not in (*EVALUATION_KEY, "is_alert")
        ]
        # Deduplication and the write share one shuffle. Larger clusters shard each date's series across more files.
        shard = F.pmod(
            F.xxhash64(*SERIES_KEY),
            math.isqrt(get_shuffle_partitions(self.store.spark)),
        ).alias("share")
        deduplicated_df = (
            evaluations.select(*ALERTS_LOG.columns, event_date("bucket_time"), shard)
            .repartition("event_date", "share")
            .groupBy("event_date", "share", *EVALUATION_KEY)
            .agg(F.max(F.struct("is_alert", *detail_cols)).alias("chosen"))
            .select(*EVALUATION_KEY, "chosen.*")
        )
        self.store.append_new(
            self.table,
            deduplicated_df.select(*self._columns),
            EVALUATION_KEY,
            is_gathered=True,
        )

    def append_distinct(
        self, evaluations: DataFrame, dates: Sequence[date] | None = None
    ) -> None:
        """Like ``append``, for rows already unique by key. Passing all their ``dates`` avoids an extra scan."""
        self.store.append_new(
            self.table, evaluations.select(*self._columns), EVALUATION_KEY, dates
        )

    @property
    def is_started(self) -> bool:
        return self.store.exists(f"{self.table}/_SUCCESS")

    def start_from(self, history: DataFrame) -> None:
        """Seed the log from ``history``, unless a write to the log has already completed."""
        if not self.is_started:
            self.append(history)

    def read(self, *periods: Period) -> DataFrame:
        """Read the rows in the given periods, or all rows if no period is given."""
        return self.read_with_writers(*periods).drop("written_by")

    def read_with_writers(self, *periods: Period) -> DataFrame:
        return self.store.committed().read_periods(
            self.table, f"{ALERTS_LOG.ddl}, written_by string", *periods
        )

    def newest_bucket(self, since: date) -> datetime | None:
        """Return the latest logged bucket time on or after ``since``, or None if there is none."""
        dates = [
            day
            for day in self.store.partitions(self.table)
            if date.fromisoformat(day) >= since
        ]
        recent_df = self.store.read_partitions(
            self.table, "bucket_time timestamp", "event_date", dates
        )
        latest_epoch = recent_df.agg(F.unix_seconds(F.max("bucket_time"))).first()[0]
        return None if latest_epoch is None else from_epoch(latest_epoch)
