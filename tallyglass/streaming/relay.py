"""Feeds a stream's micro-batches into a downstream stateful query, one step at a time.

Spark's stateful operators silently drop late rows, apply a watermark only in the batch after the one that
advanced it, and would shuffle all raw events for a hot key to a single task. Stateful streams therefore
pre-aggregate their rows, separate the late ones, and write the rest to a staging directory. After each step, the
query reading that directory runs until its watermark has taken effect, so its output never depends on timing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.periods import seconds
from tallyglass.sources.journal import Journal
from tallyglass.sources.store import Store

_NO_DATA_BATCHES_CONFIG_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


class Relay:
    """Stages one step's rows at a time for a stateful query. The watermark lags the ``clock`` column by ``delay``.

    The watermark starts at the Unix epoch and treats anything earlier as late, so clock values must be after it.
    """

    def __init__(self, store: Store, name: str, delay: timedelta = timedelta(0)):
        self._store = store
        self._name = name
        self._delay = delay
        self._journal = Journal(store, name)

    def has_passed(self, step: int) -> bool:
        return step < self._journal.entry.get("step", step)

    def pass_on(
        self,
        step: int,
        df: DataFrame,
        watermark: int,
        query: Callable[[DataFrame], DataFrame],
        sink: Callable[[DataFrame, int], None],
    ) -> None:
        """Run ``query`` on ``df`` in append mode, advancing its watermark to at least ``watermark`` (epoch seconds).

        Steps must be increasing. The last step may be retried after a failure without double-counting its rows.
        """
        spark = self._store.spark
        clock = F.timestamp_seconds(F.lit(watermark + seconds(self._delay))).alias(
            "clock"
        )
        heartbeat_df = df.limit(0).unionByName(
            spark.range(1, numPartitions=1).select(clock), allowMissingColumns=True
        )
        if is_new_step := step != self._journal.entry.get("step"):
            self._store.replace(self._name, df.union(heartbeat_df))
            self._journal.record(step=step)
        self._drain(df, query, sink)
        if not is_new_step or spark.conf.get(_NO_DATA_BATCHES_CONFIG_KEY) != "true":
            # A restarted query only applies its watermark in a non-empty batch.
            self._store.append(self._name, heartbeat_df)
            self._drain(df, query, sink)

    def _drain(
        self,
        df: DataFrame,
        query: Callable[[DataFrame], DataFrame],
        sink: Callable[[DataFrame, int], None],
    ) -> None:
        source_df = self._store.spark.readStream.schema(df.schema).parquet(
            self._store.path(self._name)
        )
        streaming_query = (
            query(source_df.withWatermark("clock", f"{seconds(self._delay)} seconds"))
            .writeStream.outputMode("append")
            .option("checkpointLocation", self._store.path(f"{self._name}_checkpoint"))
            .foreachBatch(sink)
            .trigger(availableNow=True)
            .start()
        )
        try:
            streaming_query.awaitTermination()
        finally:
            streaming_query.stop()
