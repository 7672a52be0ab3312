"""Incrementally updated storage of per-unit likes and views for registered experiments."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.experiments.units import ARM, CTR, Experiments
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.sources.incremental import VersionedTable, Revision

_COLUMNS = (
    "design string, experiment_id bigint, exp_group int, in_control boolean, in_treatment boolean, "
    "user_id bigint, likes bigint, views bigint, last_event_time timestamp"
)


def with_design(experiments: Experiments) -> DataFrame:
    """Return the registry with a ``design`` key that changes whenever the experiment is edited."""
    return experiments.table.withColumn(
        "design", F.concat_ws("_", *experiments.table.columns)
    )


class StoredUnits:
    """Unit totals partitioned by design. Appends don't reread existing rows; totals are merged on read."""

    def __init__(self, revision: Revision, name: str):
        self.revision = revision
        self.table = VersionedTable(name, _COLUMNS, "design")

    @staticmethod
    def summarize(
        activity: DataFrame, experiments: Experiments, *keys: str
    ) -> DataFrame:
        designs = with_design(experiments).select("experiment_id", "design")
        return (
            experiments.enrol(activity)
            .groupBy(*keys, *ARM, "user_id")
            .agg(*CTR.totals(), F.max("event_time").alias("last_event_time"))
            .join(broadcast_if_small(designs, experiments.count), "experiment_id")
        )

    def add(self, summary: DataFrame) -> list[str]:
        """Append ``summary`` and return the affected designs. ``summary`` should be cheap to read twice."""
        affected_designs = summary.agg(F.collect_set("design")).first()[0]
        self.revision.add(self.table, affected_designs, summary, _sum_units)
        return affected_designs

    def read(self, designs: Iterable[str] | None = None) -> DataFrame:
        return _sum_units(self.revision.read(self.table, designs))


def _sum_units(rows: DataFrame) -> DataFrame:
    last_event = F.max("last_event_time").alias("last_event_time")
    return rows.groupBy("design", *ARM, "user_id").agg(*CTR.totals(), last_event)
