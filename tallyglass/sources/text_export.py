"""Parser for the warehouse's tab-separated export of feed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("event_time", "user_id", "action", "exp_group", "os")
OK = "ok"

# Export format: the null marker, the first header field, and the value patterns.
_NULL_MARKER = r"\N"
_HEADER_PREFIX = "time"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` into a ``status`` and five typed fields, which are null unless the status is ``ok``.

    Any other status identifies the first failed check. Values are not trimmed or unquoted.
    Spark's casts are lenient, so each value must match its exact format before it is cast.
    """
    # A generator keeps the optimizer from inlining the split into every expression that uses it.
    split_df = lines_df.select(
        "*", F.explode(F.array(F.split("line", "\t"))).alias("fields")
    )
    raw_fields = {
        name: F.nullif(F.get("fields", position), F.lit(_NULL_MARKER))
        for position, name in enumerate(FIELDS)
    }
    parsed_fields = {
        **raw_fields,
        "event_time": _parse_utc_timestamp(raw_fields["event_time"]),
        "user_id": _parse_integer(raw_fields["user_id"], "bigint"),
        "exp_group": _parse_integer(raw_fields["exp_group"], "int"),
    }
    status = (
        F.when(F.col("line").isNull() | (F.col("line") == ""), "blank")
        .when(raw_fields["event_time"] == _HEADER_PREFIX, "header")
        .when(F.size("fields") != len(FIELDS), "bad_field_count")
        .when(parsed_fields["event_time"].isNull(), "bad_time")
        .when(
            raw_fields["user_id"].isNotNull() & parsed_fields["user_id"].isNull(),
            "bad_user_id",
        )
        .when(
            raw_fields["exp_group"].isNotNull() & parsed_fields["exp_group"].isNull(),
            "bad_exp_group",
        )
        .otherwise(OK)
    )
    value_columns = [
        F.when(F.col("status") == OK, parsed_fields[name]).alias(name)
        for name in FIELDS
    ]
    return split_df.withColumn("status", status).select(
        *lines_df.columns, "status", *value_columns
    )


def _parse_utc_timestamp(text: Column) -> Column:
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def _parse_integer(text: Column, data_type: str) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
