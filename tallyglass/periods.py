"""UTC time intervals that jobs take as arguments and convert to scan filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def seconds(duration: timedelta) -> int:
    return int(duration.total_seconds())


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def from_epoch(epoch_seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=epoch_seconds)


def to_epoch(moment: datetime) -> int:
    return seconds(as_utc(moment) - EPOCH)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def date_of(moment: datetime) -> date:
    return as_utc(moment).date()


def floor_to_bucket(moment: datetime) -> datetime:
    """Return the start of the 15-minute bucket containing ``moment``."""
    moment = as_utc(moment)
    return moment - (moment - EPOCH) % BUCKET


@dataclass(frozen=True)
class Period:
    """The half-open interval ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def of_dates(cls, first: date, last: date) -> Period:
        """Create a period from an inclusive date range. Use ``date.max`` for an open-ended range."""
        return cls(start_of_day(first), start_of_day(min(last, date.max - DAY) + DAY))

    @classmethod
    def of_bucket(cls, start: datetime) -> Period:
        return cls(start, start + BUCKET)

    @classmethod
    def days_before(cls, as_of: datetime, days: int) -> Period:
        """Return the period covering the last ``days`` complete days before ``as_of``."""
        today = start_of_day(date_of(as_of))
        return cls(today - days * DAY, today)

    @classmethod
    def since_yesterday(cls, end: datetime) -> Period:
        """Return the period from 00:00 on the day before ``end`` up to ``end``."""
        return cls(start_of_day(date_of(end)) - DAY, as_utc(end))

    @classmethod
    def until(cls, end: datetime) -> Period:
        return cls(start_of_day(date.min), as_utc(end))

    @property
    def is_empty(self) -> bool:
        return self.end <= self.start

    @property
    def first_date(self) -> date:
        return date_of(self.start)

    @property
    def last_date(self) -> date:
        return date_of(self.end - timedelta.resolution)

    @property
    def n_dates(self) -> int:
        return (self.last_date - self.first_date).days + 1

    @property
    def dates(self) -> list[date]:
        return [self.first_date + offset * DAY for offset in range(self.n_dates)]

    def earlier(self, duration: timedelta) -> Period:
        return Period(self.start - duration, self.end - duration)

    def reaching_back(self, lookback: timedelta) -> Period:
        return Period(
            max(self.start, start_of_day(date.min) + lookback) - lookback, self.end
        )

    def widened(self, margin: timedelta) -> Period:
        return Period(self.start - margin, self.end + margin)

    def overlap(self, other: Period) -> Period:
        start = max(self.start, other.start)
        return Period(start, max(start, min(self.end, other.end)))

    def contains(self, column: str) -> Column:
        """Build a simple range predicate on a timestamp column that can be pushed down to Parquet scans."""
        start, end = (
            f"TIMESTAMP '{as_utc(bound).isoformat()}'"
            for bound in (self.start, self.end)
        )
        return F.expr(f"{column} >= {start} AND {column} < {end}")


EMPTY_PERIOD = Period(EPOCH, EPOCH)
ALL_TIME = Period.of_dates(date.min, date.max)


def merge_periods(
    periods: Iterable[Period], across: timedelta = timedelta(0)
) -> list[Period]:
    """Merge periods that overlap or are at most ``across`` apart, and return them sorted by start time."""
    merged: list[Period] = []
    for period in sorted((p for p in periods if not p.is_empty), key=lambda p: p.start):
        if merged and period.start - merged[-1].end <= across:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return merged


def periods_of_dates(dates: Iterable[date]) -> list[Period]:
    """Return one period for each run of consecutive dates."""
    return merge_periods(Period.of_dates(day, day) for day in dates)


def dates_in(periods: Iterable[Period]) -> list[date]:
    return sorted({day for period in periods for day in period.dates})


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid a stack overflow with thousands of them."""
    if len(conditions) == 1:
        return conditions[0]
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def within(column: str, periods: Sequence[Period]) -> Column:
    return any_of([period.contains(column) for period in periods or [EMPTY_PERIOD]])
