"""Queries for event log inspection, ingestion and incremental table updates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyglass.jobs import loads, rollups, upserts
from tallyglass.operators.metrics.audit import audit_log
from tallyglass.plans.scenario import AS_OF, DAILY_LOADS_FROM
from tallyglass.sources.schemas import EVENT_LOGS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse


def event_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return ten feed rows from the ``as_of`` date to check the source's availability and schema."""
    return Warehouse(spark, data_dir).preview(as_of)


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anonymous, unclassified, late, early and duplicate rows per log and date."""
    warehouse = Warehouse(spark, data_dir)
    feed_audit, messages_audit = (
        audit_log(warehouse.log(name), name) for name in EVENT_LOGS
    )
    return feed_audit.unionByName(messages_audit)


def feed_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the TSV feed export and return each line's parse status, with parsed fields for valid lines."""
    return loads.load_feed_export(Warehouse(spark, data_dir), Store.scratch(spark))


def event_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both logs into date-partitioned stores in weekly batches and summarize each partition."""
    return loads.load_event_stores(Warehouse(spark, data_dir), Store.scratch(spark))


def daily_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial daily feed report, then upsert changes from each day's new and late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    return upserts.update_daily_report(
        warehouse, Store.scratch(spark), DAILY_LOADS_FROM
    )


def experiment_units_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each experiment's per-user likes and views in weekly batches."""
    return upserts.update_experiment_units(
        Warehouse(spark, data_dir), Store.scratch(spark)
    )


def rollup_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a rollup from on-time rows, apply late-arriving rows and return the corrections."""
    warehouse = Warehouse(spark, data_dir)
    store = Store.scratch(spark)
    rollups.write_live_rollup(warehouse, store)
    return rollups.repair_rollup(warehouse, store)
