"""Daily metrics and alerts, with day boundaries and the quiet hour defined in the business time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.jobs.monitor import rebuild_log
from tallyglass.operators.metrics.catalog import (
    CATALOG,
    CORE_FEED_METRICS,
    MESSENGER_METRICS,
)
from tallyglass.operators.metrics.measures import measure
from tallyglass.operators.metrics.slices import TOTAL
from tallyglass.operators.monitoring.seasonal import STANDARD_THRESHOLD
from tallyglass.operators.monitoring.watch_list import Monitor
from tallyglass.sources.schemas import EVENT_LOGS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.zones import UTC_ZONE, Zone

_METRICS = (*CORE_FEED_METRICS, *MESSENGER_METRICS)


def report_business_days(
    warehouse: Warehouse, store: Store, zone: Zone = UTC_ZONE
) -> DataFrame:
    """Rebuild the alert log and write each metric's value, alert count and first alert time per local date."""
    warehouse = warehouse.snapshot(*EVENT_LOGS.values())
    alert_log = rebuild_log(
        warehouse, store, [Monitor(1, TOTAL, _METRICS, STANDARD_THRESHOLD)], zone=zone
    )
    daily_alerts = (
        alert_log.filter("is_alert = 1")
        .groupBy(zone.date("bucket_time").alias("business_date"), "metric")
        .agg(F.count("*").alias("alerts"), F.min("bucket_time").alias("first_alert"))
    )
    metric_cols = [F.expr(CATALOG[name].value_sql()).alias(name) for name in _METRICS]
    daily_metrics = (
        measure(warehouse.activity(), zone.date().alias("business_date"))
        .unpivot("business_date", metric_cols, "metric", "value")
        .join(daily_alerts, ["business_date", "metric"], "left")
        .fillna(0, ["alerts"])
    )
    return store.replace("business_days", daily_metrics, ["business_date"])
