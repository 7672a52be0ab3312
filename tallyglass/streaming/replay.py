"""Backtests a streaming job by replaying historical logs in batches to simulate live arrival."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tallyglass.session import run_concurrently
from tallyglass.sizing import repartition_for_write
from tallyglass.sources import filesystem
from tallyglass.sources.ledger import load_date
from tallyglass.sources.schemas import EVENT_LOGS
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse
from tallyglass.streaming.base import StreamJob


def deliveries_by_load_time(
    warehouse: Warehouse, every: timedelta
) -> dict[str, DataFrame]:
    """Return both logs with ``loaded_at`` bucketed by ``every`` into a ``delivery`` date. Weeks start on Monday."""
    source = warehouse.needing("loaded_at")
    return {
        name: source.log(name).withColumn("delivery", load_date(every))
        for name in EVENT_LOGS
    }


def replay(
    logs: Mapping[str, DataFrame], job_factory: Callable[[Warehouse], StreamJob]
) -> DataFrame:
    """Run a job with one batch per ``delivery`` date, oldest first, and return its final result.

    The logs are copied once to shared scratch storage, then moved into the job's source one delivery at a time.
    """
    spark = next(iter(logs.values())).sparkSession
    tables = {EVENT_LOGS[name].folder: df for name, df in logs.items()}
    staging_store = Store.scratch(spark)
    source_store = Store.scratch(spark)
    run_concurrently(
        spark,
        *[
            partial(_write_by_delivery, staging_store, table, df)
            for table, df in tables.items()
        ],
        *[
            partial(source_store.replace, table, df.drop("delivery").limit(0))
            for table, df in tables.items()
        ],
    )
    job = job_factory(Warehouse(spark, source_store.location))
    for delivery in sorted(
        {partition for table in tables for partition in staging_store.partitions(table)}
    ):
        for table in tables:
            for file in staging_store.files(table, f"delivery={delivery}"):
                filesystem.move(
                    spark,
                    file,
                    f"{source_store.path(table)}/{delivery}-{posixpath.basename(file)}",
                )
        job.process_available()
    return job.finish()


def _write_by_delivery(store: Store, table: str, rows: DataFrame) -> None:
    """Write rows partitioned by delivery and clustered by event time, so read tasks can pre-aggregate per bucket."""
    store.append(
        table,
        repartition_for_write(rows, ["delivery"], ["event_time"], rows.count()),
        ["delivery"],
    )
