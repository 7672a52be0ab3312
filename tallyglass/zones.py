"""The business time zone, which defines day boundaries. Stored timestamps remain absolute instants."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta, timezone, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.clock import hour_minute, utc_date
from tallyglass.periods import DAY, Period, as_utc

# Offsets must be multiples of 15 minutes so that time buckets align across zones.
_OFFSET_PATTERN = re.compile(r"(?:UTC)?([+-])(0\d|1[0-4]):(00|15|30|45)")


@dataclass(frozen=True)
class Zone:
    name: str
    rules: tzinfo

    @classmethod
    def named(cls, name: str) -> Zone:
        """``UTC``, an offset such as ``UTC+03:00``, or a region such as ``Europe/Berlin``."""
        if offset_match := _OFFSET_PATTERN.fullmatch(name):
            sign, hours, minutes = offset_match.groups()
            return cls(
                name,
                timezone(
                    timedelta(hours=int(sign + hours), minutes=int(sign + minutes))
                ),
            )
        try:
            return cls(name, UTC if name == "UTC" else ZoneInfo(name))
        except (KeyError, ValueError, OSError) as error:
            raise ValueError(f"unknown time zone {name!r}") from error

    def wall_clock(self, timestamp_col: str) -> Column:
        """Shift ``timestamp_col`` so that, read as UTC, it gives the local time in this zone."""
        return (
            F.col(timestamp_col)
            if self.rules is UTC
            else F.from_utc_timestamp(timestamp_col, self.name)
        )

    def date(self, timestamp_col: str = "event_time") -> Column:
        return utc_date(self.wall_clock(timestamp_col))

    def time_text(self, timestamp_col: str) -> Column:
        """Format ``timestamp_col`` as local time, e.g. ``2024-01-30 21:45 UTC+03:00``."""
        day = self.date(timestamp_col).cast("string")
        time_of_day = hour_minute(self.wall_clock(timestamp_col))
        return F.concat_ws(" ", day, time_of_day, F.lit(self.name))

    def date_of(self, timestamp: datetime) -> date:
        return as_utc(timestamp).astimezone(self.rules).date()

    def dates_of(self, period: Period) -> list[date]:
        return Period.of_dates(
            self.date_of(period.start), self.date_of(period.end - timedelta.resolution)
        ).dates

    def period(
        self, first_date: date, last_date: date, since: timedelta = timedelta(0)
    ) -> Period:
        """Return the period from local time ``since`` on ``first_date`` to the end of ``last_date``."""
        start, end = (
            datetime.combine(day, time.min, self.rules)
            for day in (first_date, last_date + DAY)
        )
        return Period(as_utc(start + since), as_utc(end))

    def midnight_before(self, timestamp: datetime, days_ago: int = 0) -> datetime:
        day = self.date_of(timestamp) - days_ago * DAY
        return self.period(day, day).start

    def since_yesterday(self, end: datetime) -> Period:
        return Period(self.midnight_before(end, days_ago=1), as_utc(end))


UTC_ZONE = Zone.named("UTC")
