"""Tracking of the source files that an incremental job has ingested.

The new files found by a run form one delivery, whose rows are grouped into loads by ``loaded_at``. Files are
identified by their path relative to the table, so late-arriving files are ingested regardless of their timestamps.
The source may be relocated and files added or deleted, but as with Spark's file streams, files must be immutable.

The file listing is joined with the ledger, and only the paths to be read are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.clock import utc_date
from tallyglass.session import materialize
from tallyglass.sources.incremental import Revision
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

_REFERENCE_MONDAY = date(1970, 1, 5)


def load_date(interval: timedelta) -> Column:
    """Return the start date of a row's daily or weekly load. Weeks start on Monday."""
    day = utc_date("loaded_at")
    return F.date_sub(
        day, F.pmod(F.datediff(day, F.lit(_REFERENCE_MONDAY)), interval.days)
    )


@dataclass(frozen=True)
class Load:
    first_date: date
    rows: DataFrame


class LoadLedger:
    """Ingestion progress stored in ``revision``, so a load and its table changes are committed atomically."""

    def __init__(
        self, revision: Revision, warehouse: Warehouse, log_name: str, load_id: Column
    ):
        self._revision = revision
        self._warehouse = warehouse
        self._log_name = log_name
        self._load_id = load_id
        self._files = f"{revision.job}_files"
        self._listed = warehouse.files(log_name)

    @property
    def delivery(self) -> int:
        """The sequence number of the latest delivery, starting at 1."""
        return self._revision.note("delivery", 0)

    def deliveries(self) -> Iterator[DataFrame]:
        """Yield each delivery's rows with a ``load_id``, resuming any interrupted delivery before reading new files.

        A delivery is marked complete when the caller advances the iterator.
        """
        if self._revision.note("is_open"):
            yield self._rows_of(F.col("delivery") == self.delivery)
            self._revision.commit(is_open=False)
        if not (new_files := self._new_files()).isEmpty():
            manifest_df = new_files.select(
                "name", "file_size", F.lit(self.delivery + 1).alias("delivery")
            )
            self._revision.store.replace_partitions(
                self._files, manifest_df, ["delivery"]
            )
            self._revision.commit(
                delivery=self.delivery + 1, is_open=True, last_load=""
            )
            yield self._rows_in(new_files)
            self._revision.commit(is_open=False)

    def loads(self, aggregate_fn: Callable[[DataFrame], DataFrame]) -> Iterator[Load]:
        """Yield pending loads, oldest first. Each is committed when the caller advances the iterator.

        A delivery is scanned once for all its loads. ``aggregate_fn`` aggregates its rows and must keep ``load_id``.
        """
        for delivery_df in self.deliveries():
            summary_df = aggregate_fn(delivery_df)
            scratch_store = Store.scratch(delivery_df.sparkSession)
            scratch_store.replace("loads", summary_df, ["load_id"])
            for load_id in sorted(scratch_store.partitions("loads")):
                if load_id > self._revision.note("last_load"):
                    load_df = scratch_store.read_partitions(
                        "loads", summary_df.schema, "load_id", [load_id]
                    )
                    yield Load(date.fromisoformat(load_id), load_df.drop("load_id"))
                    self._revision.commit(last_load=load_id)

    def applied(self) -> DataFrame:
        """Return the rows of all committed loads."""
        if not self._revision.note("is_open"):
            return self._rows_of(F.lit(True))
        open_delivery_df = self._rows_of(F.col("delivery") == self.delivery)
        committed_df = open_delivery_df.filter(
            F.col("load_id").cast("string") <= self._revision.note("last_load")
        )
        return self._rows_of(F.col("delivery") < self.delivery).union(committed_df)

    def _known(self) -> DataFrame:
        files = self._revision.store.read(
            self._files, "name string, file_size bigint, delivery int"
        )
        return files.filter(F.col("delivery") <= self.delivery).withColumnRenamed(
            "file_size", "known_size"
        )

    def _new_files(self) -> DataFrame:
        new_files = materialize(
            self._listed.join(self._known(), "name", "left").filter(
                "NOT file_size <=> known_size"
            )
        )
        if modified_file := new_files.filter("known_size IS NOT NULL").first():
            raise ValueError(
                f"{modified_file.path} has been rewritten since it was loaded"
            )
        return new_files

    def _rows_of(self, delivery_filter: Column) -> DataFrame:
        return self._rows_in(
            self._listed.join(
                self._known().filter(delivery_filter), "name", "left_semi"
            )
        )

    def _rows_in(self, files: DataFrame) -> DataFrame:
        paths = files.select("path").toArrow()["path"].to_pylist()
        return self._warehouse.log_in(self._log_name, paths).withColumn(
            "load_id", self._load_id
        )
