"""A job's output directory: plain Parquet tables with idempotent writes."""

from __future__ import annotations

import posixpath
import secrets
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.functions.clock import event_date
from tallyglass.periods import Period, dates_in, within
from tallyglass.session import new_run_dir
from tallyglass.sizing import repartition_for_write
from tallyglass.sources import filesystem
from tallyglass.sources.commits import Commit, Commits, not_after

Outcome = TypeVar("Outcome")


class Store:
    """Named tables under one directory.

    ``append_new`` supports concurrent writers to a table. All other writes assume a single writer
    per table. With ``as_of_commit``, reads exclude rows added by later commits.
    """

    def __init__(
        self, spark: SparkSession, location: str, as_of_commit: int | None = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.commits = Commits(spark, self.location)
        self.as_of_commit = as_of_commit

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_run_dir(spark))

    def committed(self) -> Store:
        """Return a fixed snapshot in which each commit is visible in all of its tables or in none."""
        if self.as_of_commit is not None:
            return self
        return Store(self.spark, self.location, self.commits.latest_published())

    def notes(self) -> dict:
        """Return the latest commit's metadata, first publishing the commit if its writer did not finish."""
        self.commits.publish(version := self.commits.latest())
        return self.commits[version].notes

    def path(self, table: str) -> str:
        return f"{self.location}/{table}"

    def exists(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        """Read the columns in ``schema``. Return an empty DataFrame if the table does not exist."""
        return self._read(
            table, schema, [self.path(table)] if self.exists(table) else []
        )

    def read_partitions(
        self, table: str, schema: StructType | str, column: str, values: Iterable
    ) -> DataFrame:
        """Read the given top-level partitions without listing files in the others."""
        glob_values = ",".join(map(str, values))
        return self._read(
            table, schema, self._matching(table, f"{column}={{{glob_values}}}")
        )

    def read_periods(
        self, table: str, schema: StructType | str, *periods: Period
    ) -> DataFrame:
        """Read a date-partitioned table, filtering ``bucket_time`` to ``periods`` if any are given."""
        if not periods:
            return self.read(table, schema)
        df = self.read_partitions(table, schema, "event_date", dates_in(periods))
        return df.filter(within("bucket_time", periods))

    def read_folders(
        self, table: str, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        """Read partitions at any depth by their paths relative to the table. The paths must exist."""
        paths = [
            filesystem.glob_escape(f"{self.path(table)}/{folder}") for folder in folders
        ]
        return self._read(table, schema, paths)

    def partitions(self, table: str) -> list[str]:
        """List the top-level partition values."""
        return [folder.rpartition("=")[2] for folder in self._matching(table, "*=*")]

    def files(self, table: str, folder: str) -> set[str]:
        """Return the data file paths of a partition."""
        return set(self._matching(table, f"{folder}/part-*"))

    def replace(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with ``rows`` and read it back."""
        _build_writer(
            _repartition_and_sort(rows, partition_by), partition_by, "static"
        ).parquet(self.path(table), mode="overwrite")
        return self.read(table, rows.schema)

    def replace_partitions(
        self,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
        n_rows: int = 0,
    ) -> None:
        """Overwrite the partitions present in ``rows``, once all their new files are written.

        ``n_rows`` is an estimated row count, used to limit how many rows each task sorts.
        """
        _build_writer(
            _repartition_and_sort(rows, partition_by, sort_by, n_rows),
            partition_by,
            "dynamic",
        ).parquet(self.path(table), mode="overwrite")

    def append(
        self, table: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        # Use a random attempt ID. Appends with the same ID share a staging directory and would
        # also commit any files left there by a killed run.
        attempt_id = secrets.randbelow(2**31 - 1) + 1
        rows.write.partitionBy(*partition_by).option(
            "mapreduce.job.application.attempt.id", attempt_id
        ).parquet(self.path(table), mode="append")

    def append_new(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        dates: Sequence[date] | None = None,
        dated_by: str = "bucket_time",
        is_gathered: bool = False,
    ) -> None:
        """Append rows whose key is not already in the table. Keys must be unique within ``rows``.

        The key includes ``dated_by``, whose date partitions the table, so existing keys are read only
        from the batch's date partitions. Passing those ``dates`` saves a pass over ``rows``.
        Rows are repartitioned by date before writing unless ``is_gathered`` is set or there is only one date.
        """
        Transaction(
            self,
            lambda txn: txn.append_new(table, rows, keys, dates, dated_by, is_gathered),
        ).commit()

    def _matching(self, table: str, pattern: str) -> list[str]:
        folder = filesystem.glob_escape(self.path(table))
        return filesystem.glob_paths(self.spark, f"{folder}/{pattern}")

    def _read(
        self, table: str, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not folders:
            null_exprs = [
                f"cast(null AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path(table))
            .parquet(*folders)
        )
        visible_df = (
            df if self.as_of_commit is None else df.filter(not_after(self.as_of_commit))
        )
        return visible_df.selectExpr(*[f"`{name}`" for name in schema.names])


class Transaction(Store, Generic[Outcome]):
    """An atomic append to one or more tables, using optimistic concurrency control.

    The constructor runs ``operation``, which receives this store as of the latest commit and calls ``append_new``
    at most once per table. If another run appends to a partition the operation read or wrote before ``commit``, the
    operation is retried on the new snapshot. Decisions based on the presence or absence of stored rows therefore
    still hold at commit time. ``update_notes`` maps the store's metadata at commit time to its new metadata.
    """

    def __init__(
        self,
        store: Store,
        operation: Callable[[Transaction], Outcome],
        update_notes: Callable[[dict], dict] = dict,
    ):
        super().__init__(store.spark, store.location)
        self._plan, self._amend = operation, update_notes
        self._prepare()

    @property
    def added(self) -> Store:
        """A store containing the rows staged by this transaction so far."""
        return Store(self.spark, self.commits.stage_folder(self._own.stage))

    def read(self, table: str, schema: StructType | str) -> DataFrame:
        self._relied_on.add(table)
        return super().read(table, schema)

    def read_partitions(
        self, table: str, schema: StructType | str, column: str, values: Iterable
    ) -> DataFrame:
        values = list(values)
        self._relied_on.update(f"{table}/{column}={value}" for value in values)
        return super().read_partitions(table, schema, column, values)

    def read_folders(
        self, table: str, schema: StructType | str, folders: Sequence[str]
    ) -> DataFrame:
        self._relied_on.update(f"{table}/{folder}" for folder in folders)
        return super().read_folders(table, schema, folders)

    def append_new(
        self,
        table: str,
        rows: DataFrame,
        keys: Sequence[str],
        dates: Sequence[date] | None = None,
        dated_by: str = "bucket_time",
        is_gathered: bool = False,
    ) -> None:
        rows = rows.withColumn("event_date", event_date(dated_by))
        if self.exists(table):
            dates = dates or rows.agg(F.collect_set("event_date")).first()[0]
            key_schema = rows.select(*keys).schema
            existing_keys_df = self.read_partitions(
                table, key_schema, "event_date", dates
            )
            rows = rows.join(existing_keys_df, list(keys), "left_anti").select(
                *rows.columns
            )
        is_gathered = is_gathered or len(dates or ()) == 1
        self.added.append(
            table,
            rows if is_gathered else _repartition_and_sort(rows, ["event_date"]),
            ["event_date"],
        )
        staged_files = [
            path.partition(f"/{self._own.stage}/")[2]
            for path in self.added.files(table, "*")
        ]
        self._own = replace(
            self._own,
            tables=[*self._own.tables, table],
            files=[*self._own.files, *staged_files],
        )
        self._relied_on.update(map(posixpath.dirname, staged_files))

    def commit(self) -> Outcome:
        """Commit the staged rows, retrying on conflict, and return the result of the successful attempt."""
        while self._is_outrun():
            self.as_of_commit += 1
            if self.commits[self.as_of_commit].adds_to(self._relied_on):
                filesystem.remove_owned_dir(self.spark, self.added.location)
                self._prepare()
        filesystem.remove_owned_dir(self.spark, self.added.location)
        return self._outcome

    def _prepare(self) -> None:
        self.as_of_commit, self._own = self.commits.latest(), Commit(uuid.uuid4().hex)
        self._relied_on: set[str] = set()
        self.commits.publish(self.as_of_commit)
        self._outcome = self._plan(self)

    def _is_outrun(self) -> bool:
        """Try to claim the next version if there are changes, and publish whichever commit gets it.

        Return True if another writer claimed it first.
        """
        notes = self.commits[self.as_of_commit].notes
        next_version = self.as_of_commit + 1
        pending_commit = replace(self._own, notes=self._amend(notes))
        if not pending_commit.files and pending_commit.notes == notes:
            return False
        winning_commit = self.commits.claim(next_version, pending_commit)
        self.commits.publish(next_version)
        return winning_commit.stage != pending_commit.stage


def _repartition_and_sort(
    rows: DataFrame,
    partition_by: Sequence[str],
    sort_by: Sequence[str] = (),
    n_rows: int = 0,
) -> DataFrame:
    if not partition_by:
        return rows
    return repartition_for_write(
        rows, partition_by, sort_by, n_rows
    ).sortWithinPartitions(*partition_by, *sort_by)


def _build_writer(
    rows: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    return rows.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", overwrite_mode
    )
