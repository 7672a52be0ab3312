"""Test helpers for injecting job failures and inspecting stored output."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyglass.sources.journal import Journal
from tallyglass.sources.store import Store
from tests.comparing import rows_of


@contextmanager
def stopped_before_writing(table: str, skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` writes to ``table``, fail before the next one, and assert that the block raises."""
    original_write = DataFrameWriter.parquet
    attempts = []

    def write_or_fail(writer, path, **options):
        if path.endswith(table):
            attempts.append(path)
            if len(attempts) > skip:
                raise OSError("stopped by the test")
        original_write(writer, path, **options)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_or_fail)
        yield


@contextmanager
def stopped_before_recording(field: str, skip: int = 0) -> Iterator[None]:
    """Allow ``skip`` journal updates to ``field``, fail before the next one, and assert that the block raises."""
    original_record, attempts = Journal.record, []

    def record_or_fail(journal, **changes):
        if field in changes:
            attempts.append(changes)
            if len(attempts) > skip:
                raise OSError("stopped by the test")
        original_record(journal, **changes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Journal, "record", record_or_fail)
        yield


@contextmanager
def stopped_while_writing(table: str, skip: int = 0) -> Iterator[None]:
    """Like ``stopped_before_writing``, but simulate a partial write: old files deleted, new files truncated."""
    original_write = DataFrameWriter.parquet
    attempts = []

    def write_and_truncate(writer, path, **options):
        existing_files = set(Path(path).rglob("part-*"))
        original_write(writer, path, **options)
        if path.endswith(table):
            attempts.append(path)
            if len(attempts) > skip:
                for file in set(Path(path).rglob("part-*")) - existing_files:
                    file.write_bytes(file.read_bytes()[:20])
                raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_and_truncate)
        yield


def list_data_files(store: Store, table: str = "") -> set[Path]:
    return {path for path in Path(store.path(table)).rglob("part-*") if path.is_file()}


def snapshot_store(store: Store) -> dict[str, list[str]]:
    """Return all stored rows as sorted strings, keyed by directory relative to the store root."""
    snapshot = {}
    for file in list_data_files(store):
        is_csv = file.suffix == ".csv"
        rows = (
            file.read_text().splitlines()
            if is_csv
            else rows_of(pq.ParquetFile(file).read())
        )
        snapshot.setdefault(str(file.parent.relative_to(store.location)), []).extend(
            map(repr, rows)
        )
    return {directory: sorted(rows) for directory, rows in snapshot.items()}


def read_stored_rows(store: Store, table: str) -> list[dict]:
    return store.spark.read.parquet(store.path(table)).toArrow().to_pylist()
