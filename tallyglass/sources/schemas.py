"""Expected schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when an input is missing a required column or a column has the wrong type."""


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its columns with their Spark types. Extra columns are allowed.

    ``optional`` columns may be missing unless a job explicitly requires them.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        """The table's file or directory name within the warehouse directory."""
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    def check(self, rows: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
        """Validate the schema and return ``rows``, or raise a ``SchemaError`` listing every mismatch."""
        actual_types = dict(rows.dtypes)
        errors = [
            f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
            for column, data_type in self.columns.items()
            if actual_types.get(column) != data_type
            and (
                column in (*actual_types, *required_columns)
                or column not in self.optional
            )
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows

    def only(self, *columns: str) -> TableSchema:
        """Return a schema with only the given columns, all required. Undeclared columns are ignored."""
        return TableSchema(
            self.name,
            {
                name: data_type
                for name, data_type in self.columns.items()
                if name in columns
            },
        )


FEED_ACTIONS = TableSchema(
    "feed_actions",
    {
        "event_time": "timestamp",
        "user_id": "bigint",
        "action": "string",
        "exp_group": "int",
        "os": "string",
        "city": "string",
        "post_id": "bigint",
        "loaded_at": "timestamp",
    },
    optional=("exp_group", "os", "city", "post_id", "loaded_at"),
)

MESSAGE_ACTIONS = TableSchema(
    "message_actions",
    {
        "event_time": "timestamp",
        "user_id": "bigint",
        "receiver_id": "bigint",
        "os": "string",
        "city": "string",
        "loaded_at": "timestamp",
    },
    optional=("receiver_id", "os", "city", "loaded_at"),
)

FEED_EXPORT = TableSchema(
    "feed_export", {"line_id": "bigint", "file_name": "string", "line": "string"}
)

ALERTS_LOG = TableSchema(
    "alerts_log",
    {
        "bucket_time": "timestamp",
        "day_0_value": "double",
        "day_1_value": "double",
        "day_7_value": "double",
        "day_1_diff": "double",
        "day_7_diff": "double",
        "slice": "string",
        "group_level": "string",
        "metric": "string",
        "metric_name": "string",
        "is_alert": "int",
    },
)

TRAINING_SET = TableSchema(
    "training_set",
    {
        "id": "bigint",
        "features": "array<double>",
        "label": "double",
        "retained": "int",
        "mask": "boolean",
    },
)

EXPERIMENTS = TableSchema(
    "experiments",
    {
        "experiment_id": "bigint",
        "control_group": "int",
        "treatment_group": "int",
        "first_date": "date",
        "last_date": "date",
    },
)

MONITOR_SPECS = TableSchema(
    "monitor_specs",
    {
        "monitor_id": "bigint",
        "slice": "string",
        "group_levels": "array<string>",
        "metrics": "array<string>",
        "threshold": "double",
    },
)

ALERT_OWNERS = TableSchema(
    "alert_owners", {"kind": "string", "name": "string", "owner": "string"}
)

CHART_LINKS = TableSchema(
    "chart_links", {"slice": "string", "metric": "string", "url": "string"}
)

FEED = "feed"
MESSAGES = "messages"
EVENT_LOGS = {FEED: FEED_ACTIONS, MESSAGES: MESSAGE_ACTIONS}
