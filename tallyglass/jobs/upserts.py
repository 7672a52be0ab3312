"""Incremental upserts of new and late-arriving rows into stored aggregates, without rescanning earlier rows."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import rounded_percent
from tallyglass.operators.experiments.stored_units import StoredUnits, with_design
from tallyglass.operators.experiments.units import CTR, UNIT, Experiments
from tallyglass.operators.metrics.reports import FEED_REPORT_METRICS
from tallyglass.operators.metrics.running import RunningMeasures
from tallyglass.periods import DAY, WEEK
from tallyglass.session import materialize
from tallyglass.sources.activity import to_activity
from tallyglass.sources.incremental import Revision
from tallyglass.sources.ledger import LoadLedger, load_date
from tallyglass.sources.schemas import EXPERIMENTS, FEED, FEED_ACTIONS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

_REPORT = "daily_report"
_FIRST_BUILD = "daily_report_first_build"
_UNITS = "experiment_units"


def update_daily_report(
    warehouse: Warehouse, store: Store, daily_from: date
) -> DataFrame:
    """Incrementally update the daily feed report, upserting only the dates affected by each load.

    Rows loaded before ``daily_from`` form the initial build; later rows are merged one load date
    at a time. ``outcome`` shows how each date compares with the initial build.
    """
    revision = Revision(store, _REPORT)
    measures = _daily_measures()
    backlog_date = daily_from - DAY
    feed = warehouse.needing("loaded_at").snapshot(FEED_ACTIONS)
    ledger = LoadLedger(
        revision, feed, FEED, F.greatest(load_date(DAY), F.lit(backlog_date))
    )
    for load in ledger.loads(
        lambda df: measures.to_visits(to_activity({FEED: df}), "load_id")
    ):
        measures.merge(revision, load.rows)
        if (ledger.delivery, load.first_date) == (1, backlog_date):
            store.replace(
                _FIRST_BUILD,
                measures.read(revision).select("event_date", *FEED_REPORT_METRICS),
            )

    report = read_daily_report(store)
    metrics = F.struct("dau", "likes", "views")
    first_build = store.read(_FIRST_BUILD, report.schema).select(
        "event_date", metrics.alias("before")
    )
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == metrics, "unchanged")
        .otherwise("updated")
    )
    return (
        report.join(first_build, "event_date", "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def read_daily_report(store: Store) -> DataFrame:
    """Read the report as of the last fully merged load, even during an update or after an interruption."""
    return (
        _daily_measures()
        .read(Revision(store, _REPORT))
        .select("event_date", *FEED_REPORT_METRICS)
    )


def update_experiment_units(
    warehouse: Warehouse, store: Store, every: timedelta = WEEK
) -> DataFrame:
    """Incrementally update the stored per-unit likes and views of every registered experiment.

    Experiments registered or edited since the last run are first backfilled from earlier loads,
    reading only the dates those experiments cover.
    """
    feed = warehouse.needing("exp_group", "loaded_at").snapshot(FEED_ACTIONS)
    registered = Experiments.from_table(warehouse.table(EXPERIMENTS))
    revision = Revision(store, _UNITS)
    units = StoredUnits(revision, _UNITS)
    ledger = LoadLedger(revision, feed, FEED, load_date(every))

    def summarize(df: DataFrame, experiments: Experiments, *keys: str) -> DataFrame:
        activity = to_activity(
            {FEED: df.filter(experiments.period.contains("event_time"))}
        )
        return units.summarize(activity, experiments, *keys)

    designs = with_design(registered).agg(F.collect_set("design")).first()[0]
    if ledger.delivery and (
        new_designs := set(designs) - set(revision.note("designs"))
    ):
        to_backfill = Experiments.from_table(
            with_design(registered).filter(F.col("design").isin(new_designs))
        )
        units.add(materialize(summarize(ledger.applied(), to_backfill)))
    revision.retain(units.table, designs)
    revision.commit(designs=designs)

    for load in ledger.loads(lambda df: summarize(df, registered, "load_id")):
        units.add(load.rows)
    return units.read().select(
        *UNIT, *CTR.columns, CTR.per_unit().alias("ctr"), "last_event_time"
    )


def _daily_measures() -> RunningMeasures:
    derived_metrics = {
        "dau": F.col("users_feed"),
        "ctr_pct": rounded_percent("likes", "views"),
    }
    return RunningMeasures(_REPORT, derived_metrics, width=DAY)
