"""Readers for the input tables, with schema validation on read."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.periods import Period, any_of, as_utc, date_of, start_of_day, within
from tallyglass.session import create_local_df
from tallyglass.sources import filesystem
from tallyglass.sources.activity import to_activity
from tallyglass.sources.schemas import (
    EVENT_LOGS,
    FEED,
    FEED_ACTIONS,
    MESSAGES,
    TableSchema,
)


class Warehouse:
    """A directory that holds each input table as a Parquet file or directory named ``<table>.parquet``.

    Event logs are read for the given periods, or in full if none are given. Optional columns
    may be missing as long as the job doesn't read them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._pinned: dict[str, DataFrame] = {}
        self._needs: Sequence[str] = ()

    def needing(self, *columns: str) -> Warehouse:
        """Return a copy that requires these optional columns in every table that declares them."""
        warehouse = copy(self)
        warehouse._needs = (*self._needs, *columns)
        return warehouse

    def table(self, schema: TableSchema) -> DataFrame:
        df = (
            self._pinned[schema.name]
            if schema.name in self._pinned
            else self._open(schema)
        )
        return schema.check(df, self._needs)

    def table_or_empty(self, schema: TableSchema) -> DataFrame:
        """Read an optional config table, returning an empty DataFrame if it does not exist."""
        try:
            return self.table(schema)
        except AnalysisException as error:
            if error.getCondition() not in (
                "PATH_NOT_FOUND",
                "TABLE_OR_VIEW_NOT_FOUND",
            ):
                raise
        return create_local_df(self.spark, [], schema.ddl)

    def snapshot(self, *schemas: TableSchema) -> Warehouse:
        """Validate these tables now and pin their file listings so every step of a job reads the same data."""
        warehouse = copy(self)
        warehouse._pinned = self._pinned | {
            schema.name: self.table(schema) for schema in schemas
        }
        return warehouse

    def log(self, log_name: str, *periods: Period) -> DataFrame:
        """Read a log's raw rows, with partition pruning if it is partitioned by ``event_date``."""
        df = self.table(EVENT_LOGS[log_name])
        if not periods:
            return df
        if "event_date" in df.columns:
            date_filters = [
                F.col("event_date").between(p.first_date, p.last_date) for p in periods
            ]
            df = df.filter(any_of(date_filters))
        return df.filter(within("event_time", periods))

    def activity(self, *periods: Period) -> DataFrame:
        return to_activity({name: self.log(name, *periods) for name in EVENT_LOGS})

    def feed_activity(self, *periods: Period) -> DataFrame:
        return to_activity({FEED: self.log(FEED, *periods)})

    def message_activity(self, *periods: Period) -> DataFrame:
        return to_activity({MESSAGES: self.log(MESSAGES, *periods)})

    def preview(self, as_of: datetime, n_rows: int = 10) -> DataFrame:
        """Return up to ``n_rows`` arbitrary raw feed rows from today. The scan stops at the limit."""
        today = Period(start_of_day(date_of(as_of)), as_utc(as_of))
        df = self.log(FEED, today)
        return df.select(*FEED_ACTIONS.only(*df.columns).columns).limit(n_rows)

    def stream(self, log_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a log as a file stream, oldest files first, using its declared schema."""
        schema = EVENT_LOGS[log_name].only(*self.log(log_name).columns)
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return self._open_stream(schema, options).select(*schema.columns)

    def files(self, log_name: str) -> DataFrame:
        """List a log's files without reading them: ``name`` (relative to the table), ``path`` and ``file_size``."""
        table_path = filesystem.qualify_path(
            self.spark, self._path(EVENT_LOGS[log_name])
        )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        name = F.substr("path", F.lit(len(table_path) + 2)).alias("name")
        return reader.load(filesystem.glob_escape(table_path)).select(
            name, "path", F.col("length").alias("file_size")
        )

    def log_in(self, log_name: str, paths: Sequence[str]) -> DataFrame:
        """Read raw rows from the given files of a log."""
        log_df = self.log(log_name)
        table_path = self._path(EVENT_LOGS[log_name])
        if not paths:
            return log_df.limit(0)
        if filesystem.is_file(self.spark, table_path):
            return log_df
        reader = self.spark.read.schema(log_df.schema).option("basePath", table_path)
        return reader.parquet(*map(filesystem.glob_escape, paths))

    def _path(self, schema: TableSchema) -> str:
        return f"{self.location}/{schema.folder}"

    def _open(self, schema: TableSchema) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path(schema))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        # An empty partitioned table has no files to infer the schema from.
        return self.spark.read.schema(schema.ddl).parquet(self._path(schema))

    def _open_stream(self, schema: TableSchema, options: dict) -> DataFrame:
        path = self._path(schema)
        if filesystem.is_file(self.spark, path):
            # File streams require a directory or a glob, so match a single file with a glob.
            path = f"{filesystem.glob_escape(self.location)}/{{{schema.folder}}}"
        return self.spark.readStream.schema(schema.ddl).options(**options).parquet(path)


class CatalogWarehouse(Warehouse):
    """A warehouse backed by a Spark catalog database, where ``location`` is the database name."""

    def _path(self, schema: TableSchema) -> str:
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(?)", [f"{self.location}.{schema.name}"]
        )
        return {row.col_name: row.data_type for row in details_df.collect()}["Location"]

    def _open(self, schema: TableSchema) -> DataFrame:
        return self.spark.table(f"{self.location}.{schema.name}")

    def _open_stream(self, schema: TableSchema, options: dict) -> DataFrame:
        return self.spark.readStream.options(**options).table(
            f"{self.location}.{schema.name}"
        )
