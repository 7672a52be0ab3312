"""Jobs that maintain rollups of both event logs: 15-minute metrics, late-data repair, and daily audience sketches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import event_date, is_on_time
from tallyglass.operators.metrics.audience import (
    build_daily_sketches,
    estimate_rolling_audience,
)
from tallyglass.operators.metrics.rollup import (
    ROLLUP_COUNTS,
    activity_rollup,
    to_series,
)
from tallyglass.periods import EMPTY_PERIOD, Period, as_utc, periods_of_dates
from tallyglass.session import materialize
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

_ROLLUP = "activity_rollup"
_SKETCHES = "audience_sketches"
_SKETCH_COLUMNS = "log_name string, event_date date, sketch binary"


def write_rollup(warehouse: Warehouse, store: Store) -> DataFrame:
    """Write the gap-filled 15-minute rollup of all history, partitioned by date."""
    return store.replace(_ROLLUP, activity_rollup(warehouse.activity()), ["event_date"])


def write_live_rollup(warehouse: Warehouse, store: Store) -> DataFrame:
    """Write the rollup without late-arriving rows, matching what a live dashboard would have shown."""
    on_time = warehouse.needing("loaded_at").activity().filter(is_on_time())
    return store.replace(_ROLLUP, activity_rollup(on_time), ["event_date"])


def repair_rollup(
    warehouse: Warehouse, store: Store, loaded_since: datetime | None = None
) -> DataFrame:
    """Backfill late-arriving rows into the stored rollup and return the corrected values.

    Distinct user counts are not additive, so each date is recomputed from all of its events and changed
    partitions are overwritten. If ``loaded_since`` is set (e.g. to the time of the last repair), only
    dates that have received late rows since then are recomputed.
    """
    periods = []
    if loaded_since is not None:
        activity = warehouse.needing("loaded_at").activity()
        late_rows = activity.filter(
            ~is_on_time() & (F.col("loaded_at") >= as_utc(loaded_since))
        )
        periods = periods_of_dates(
            late_rows.agg(F.collect_set(event_date())).first()[0]
        ) or [EMPTY_PERIOD]
    repaired = materialize(activity_rollup(warehouse.activity(*periods)))
    live = store.read(_ROLLUP, repaired.schema)

    def unpivot_metrics(rollup: DataFrame, value_column: str) -> DataFrame:
        return to_series(rollup, ROLLUP_COUNTS, ["event_date"]).withColumnRenamed(
            "value", value_column
        )

    corrections = materialize(
        unpivot_metrics(live, "live_value")
        .join(
            unpivot_metrics(repaired, "repaired_value"),
            ["event_date", "bucket_time", "metric"],
            "right",
        )
        .fillna(0)
        .filter(F.col("live_value") != F.col("repaired_value"))
    )
    changed_partitions = repaired.join(corrections, "event_date", "left_semi")
    store.replace_partitions(_ROLLUP, changed_partitions, ["event_date"])
    return corrections.drop("event_date")


def update_audience_sketches(
    warehouse: Warehouse, store: Store, period: Period | None = None
) -> DataFrame:
    """Write a distinct-user sketch per log and date, for a period of whole dates or for all history."""
    activity = warehouse.activity(period) if period else warehouse.activity()
    store.replace_partitions(_SKETCHES, build_daily_sketches(activity), ["event_date"])
    return store.read(_SKETCHES, _SKETCH_COLUMNS)


def read_rolling_audience(store: Store, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """Estimate audience sizes over rolling windows, given in days, using only the stored sketches."""
    return estimate_rolling_audience(store.read(_SKETCHES, _SKETCH_COLUMNS), windows)
