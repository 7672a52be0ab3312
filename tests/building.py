"""Helpers for building small input tables of synthetic test data."""

from __future__ import annotations

import os
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyglass.sources import schemas

MINUTE = timedelta(minutes=1)

_ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
_TABLES = [
    table for table in vars(schemas).values() if isinstance(table, schemas.TableSchema)
]
_FIRST_FILE_TIME = time.time()


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def feed_row(
    when: datetime, user_id: int | None, action: str | None = "view", **columns
) -> dict:
    return {
        **message_row(when, user_id),
        "action": action,
        "exp_group": 1,
        "post_id": 1,
        **columns,
    }


def message_row(when: datetime, user_id: int | None, **columns) -> dict:
    defaults = {"receiver_id": 1, "os": "iOS", "city": "Northby", "loaded_at": when}
    return {"event_time": when, "user_id": user_id, **defaults, **columns}


def make_alert_log_row(when: datetime, is_alert: int = 0, **columns) -> dict:
    series = {
        "slice": "total",
        "group_level": "total",
        "metric": "views",
        "metric_name": "View count",
    }
    values = {"day_0_value": 1.0, "day_1_value": 10.0, "day_7_value": 10.0}
    diffs = {"day_1_diff": 0.9, "day_7_diff": 0.9}
    return {
        "bucket_time": when,
        "is_alert": is_alert,
        **series,
        **values,
        **diffs,
        **columns,
    }


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for table in _TABLES:
        table_dir = data_dir / f"{table.name}.parquet"
        if table_dir.exists() and table.name not in rows_by_table:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in table.columns.items()]
        )
        part_number = len(list(table_dir.iterdir()))
        temp_file = table_dir / ".incomplete"
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(table.name, []), schema), temp_file
        )
        # Streaming sources read files in modification-time order and must never see a partial write.
        os.utime(temp_file, (_FIRST_FILE_TIME + part_number,) * 2)
        temp_file.rename(table_dir / f"part-{part_number:03}.parquet")
    return str(data_dir)
