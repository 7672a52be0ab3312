"""UTC date and time arithmetic on epoch seconds, so results are independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.periods import BUCKET, DAY, seconds

# Delay between a bucket's start and its publication. Rows loaded at or after that cutoff are late.
CLOSING_DELAY = timedelta(minutes=30)


def bucket_start(time: Column | str, width: timedelta = BUCKET) -> Column:
    epoch_seconds = F.unix_seconds(time)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, seconds(width)))


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / seconds(DAY)).cast("int")
    )


def midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * seconds(DAY))


def shift_time(time: Column | str, offset: timedelta | Column) -> Column:
    """Shift ``time`` by a timedelta or a column of seconds. A day is always 24 hours."""
    offset_seconds = (
        offset.cast("long") if isinstance(offset, Column) else seconds(offset)
    )
    return F.timestamp_micros(F.unix_micros(time) + offset_seconds * 1_000_000)


def second_of_day(time: Column | str) -> Column:
    return F.pmod(F.unix_seconds(time), seconds(DAY))


def hour_minute(time: Column | str) -> Column:
    """Format the time of day as ``HH:mm``."""
    minute_of_day = F.floor(second_of_day(time) / 60)
    return F.format_string("%02d:%02d", F.floor(minute_of_day / 60), minute_of_day % 60)


def event_date(time: Column | str = "event_time") -> Column:
    """Return the ``event_date`` column used for grouping and partitioning."""
    return utc_date(time).alias("event_date")


def event_bucket(width: timedelta = BUCKET) -> Column:
    """Return the ``bucket_time`` column used for grouping."""
    return bucket_start("event_time", width).alias("bucket_time")


def loaded_before_close(bucket: Column | str) -> Column:
    """Check whether the row was loaded into the warehouse before ``bucket`` closed."""
    return F.col("loaded_at") < shift_time(bucket, CLOSING_DELAY)


def is_on_time() -> Column:
    """Check whether the row was loaded into the warehouse before its event-time bucket closed."""
    return loaded_before_close(bucket_start("event_time"))
