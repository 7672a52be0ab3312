"""Running aggregates that accept out-of-order rows and update their results as late data arrives.

Lateness is unbounded, so a state store could never evict a user. These streams keep their state in
partitioned tables instead, and each batch reads and updates only the partitions that its rows affect.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date
from tallyglass.operators.experiments.significance import WELCH_COLUMNS, welch_test
from tallyglass.operators.experiments.stored_units import with_design
from tallyglass.operators.experiments.units import CTR, SIDES, Experiments
from tallyglass.operators.metrics.rollup import ROLLUP_COUNTS
from tallyglass.operators.metrics.running import RunningMeasures
from tallyglass.operators.metrics.slices import LEVEL, MONITORED_SLICES
from tallyglass.operators.monitoring.windows import WINDOW_BUCKETS
from tallyglass.session import materialize
from tallyglass.sources.activity import to_activity
from tallyglass.sources.incremental import VersionedTable, Revision
from tallyglass.sources.schemas import EXPERIMENTS, FEED, MESSAGES
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.base import StreamJob
from tallyglass.streaming.user_state import N_USER_BUCKETS, UserState


class VersionedStream(StreamJob):
    """A streaming job that commits one revision of its tables per batch, along with the batch ID."""

    @abstractmethod
    def revise(self, revision: Revision, activity_df: DataFrame) -> None:
        """Merge one batch into the job's tables."""

    def rows(self) -> DataFrame:
        return to_activity(self.logs)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        revision = self.revision()
        if batch_id > revision.note("batch_id", -1):
            self.revise(revision, batch_df)
            revision.commit(batch_id=batch_id)

    def revision(self) -> Revision:
        return Revision(self.store, self.name)


class MeasureStream(VersionedStream):
    """Maintains counters and exact distinct user counts per window and level."""

    measures: RunningMeasures

    def revise(self, revision: Revision, activity_df: DataFrame) -> None:
        self.measures.merge(revision, materialize(self.measures.to_visits(activity_df)))


class RollupStream(MeasureStream):
    """Maintains the 15-minute rollup of both logs, with one row per non-empty bucket."""

    name = "running_rollup"
    log_names = (FEED, MESSAGES)

    @cached_property
    def measures(self) -> RunningMeasures:
        return RunningMeasures(self.name, {"ctr": F.try_divide("likes", "views")})

    def result(self) -> DataFrame:
        rollup_df = self.measures.read(self.revision())
        return rollup_df.select(
            F.col("window_start").alias("bucket_time"), *ROLLUP_COUNTS, "ctr"
        )


class BaselineStream(MeasureStream):
    """Maintains feed baselines per monitored level over 45-minute windows that slide every 15 minutes."""

    name = "running_baselines"
    needs = ("os",)

    @cached_property
    def measures(self) -> RunningMeasures:
        baselines = {
            "users_baseline": F.col("users_feed") / WINDOW_BUCKETS,
            "likes_baseline": F.col("likes") / WINDOW_BUCKETS,
            "views_baseline": F.col("views") / WINDOW_BUCKETS,
            "ctr_baseline": F.try_divide("likes", "views"),
        }
        return RunningMeasures(
            self.name, baselines, n_buckets=WINDOW_BUCKETS, slices=MONITORED_SLICES
        )

    def result(self) -> DataFrame:
        return self.measures.read(self.revision()).select(
            "window_start", *LEVEL, *self.measures.derived
        )


class OverlapStream(VersionedStream):
    """Tracks users active in both feed and messenger on the same date, with their first event time in each.

    The logs are unioned and aggregated rather than joined: a stream-stream join would buffer every
    event and produce the Cartesian product of a high-volume user's feed rows and messages. A batch reads
    only its users' hash buckets, and writes only the users whose first event times changed.
    """

    name = "matched_users"
    log_names = (FEED, MESSAGES)

    _KEY = ("event_date", "user_id")
    _FIRST_TIMES = {FEED: "first_feed_time", MESSAGES: "first_message_time"}
    _COLUMNS = "event_date date, user_id bigint, first_feed_time timestamp, first_message_time timestamp"
    _MATCHED = VersionedTable(name, _COLUMNS, "event_date")

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        user_buckets: int = N_USER_BUCKETS,
        **options,
    ):
        super().__init__(warehouse, store, **options)
        aggregates = dict.fromkeys(self._FIRST_TIMES.values(), F.min)
        self._seen = UserState(
            f"{self.name}_seen", "event_date", (), aggregates, user_buckets
        )

    def revise(self, revision: Revision, activity_df: DataFrame) -> None:
        time_cols = [
            F.when(F.col("log_name") == log_name, F.col("event_time")).alias(column)
            for log_name, column in self._FIRST_TIMES.items()
        ]
        changes_df = self._seen.merge(
            revision, activity_df.select(event_date(), "user_id", *time_cols)
        )
        matched_df = changes_df.select(*self._KEY, "after.*").dropna()
        revision.add(
            self._MATCHED,
            matched_df.agg(F.collect_set("event_date")).first()[0],
            matched_df,
            self._earliest,
        )

    def result(self) -> DataFrame:
        return self._earliest(self.revision().read(self._MATCHED))

    def _earliest(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            *[F.min(column).alias(column) for column in self._FIRST_TIMES.values()]
        )


class ExperimentStream(VersionedStream):
    """Maintains a running Welch's t-test on per-user CTR for every registered experiment.

    Moments are computed from a frequency table whose cells count the units per arm, likes and views. A batch
    retracts each of its users from their old cell and adds them to their new one, without reading other units.
    The counts are integers, so no floating-point error accumulates. An experiment must be registered before the
    stream reaches its start date.
    """

    name = "experiment_summary"
    needs = ("exp_group",)

    _TESTS = VersionedTable(
        name,
        "design string, experiment_id bigint, n_control bigint, n_treatment bigint, mean_control double, "
        "mean_treatment double, t_stat double, df double, p_value double",
        "design",
    )
    _CELL = ("design", "exp_group", *SIDES, *CTR.columns)
    _CELLS = VersionedTable(
        f"{name}_cells",
        "design string, exp_group int, in_control boolean, in_treatment boolean, likes bigint, views bigint, "
        "n_units bigint",
        "design",
    )

    def __init__(
        self,
        warehouse: Warehouse,
        store: Store,
        user_buckets: int = N_USER_BUCKETS,
        **options,
    ):
        super().__init__(warehouse, store, **options)
        self.experiments = Experiments.from_table(warehouse.table(EXPERIMENTS))
        aggregates = dict.fromkeys(CTR.columns, F.sum)
        self._units = UserState(
            f"{self.name}_units",
            "design",
            ("exp_group", *SIDES),
            aggregates,
            user_buckets,
        )

    def revise(self, revision: Revision, activity_df: DataFrame) -> None:
        experiments = replace(self.experiments, table=with_design(self.experiments))
        changes_df = self._units.merge(revision, experiments.enrol(activity_df))
        delta_df = changes_df.selectExpr(
            "*", "stack(2, before, -1, after, 1) AS (cell, n_units)"
        ).dropna(subset="cell")
        changed_designs = changes_df.agg(F.collect_set("design")).first()[0]
        cells_df = (
            revision.read(self._CELLS, changed_designs)
            .unionByName(
                delta_df.select("design", "exp_group", *SIDES, "cell.*", "n_units")
            )
            .groupBy(*self._CELL)
            .agg(F.sum("n_units").alias("n_units"))
        )
        revision.replace(self._CELLS, changed_designs, cells_df.filter("n_units > 0"))

        designs_df = with_design(self.experiments).select("design", "experiment_id")
        registered_designs = designs_df.agg(F.collect_set("design")).first()[0]
        stale_designs = {
            *changed_designs,
            *(set(registered_designs) - set(revision.partitions(self._TESTS))),
        }
        samples_df = revision.read(self._CELLS, stale_designs).withColumn(
            "value", CTR.per_unit()
        )
        tests_df = welch_test(samples_df, ["design"], weight="n_units")
        results_df = designs_df.filter(F.col("design").isin(stale_designs)).join(
            tests_df, "design", "left"
        )
        revision.replace(
            self._TESTS,
            stale_designs,
            results_df.fillna(0, ["n_control", "n_treatment"]),
        )

    def result(self) -> DataFrame:
        current_df = (
            self.revision()
            .read(self._TESTS)
            .join(with_design(self.experiments), "design", "left_semi")
        )
        return current_df.select("experiment_id", *WELCH_COLUMNS)
