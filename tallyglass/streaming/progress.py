"""Tracks which buckets a stream has published and which are still pending."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyglass.operators.metrics.rollup import explode_buckets
from tallyglass.periods import Period, dates_in, from_epoch, merge_periods, to_epoch
from tallyglass.zones import UTC_ZONE, Zone


@dataclass(frozen=True)
class DueBuckets:
    """Buckets ready to publish: those in ``period`` whose local date in ``zone`` is one of ``days``."""

    period: Period
    days: list[date]
    zone: Zone

    @property
    def periods(self) -> list[Period]:
        return merge_periods(
            self.zone.period(day, day).overlap(self.period) for day in self.days
        )

    @property
    def dates(self) -> list[date]:
        """The UTC partition dates that these buckets fall on."""
        return dates_in(self.periods)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.range(1, numPartitions=1).select(explode_buckets(self.periods))


@dataclass(frozen=True)
class Progress:
    """A stream's progress, with times in epoch seconds.

    ``clocks`` holds the high-water marks used to close buckets. ``published`` maps each local date on the calendar
    to the time it has been published up to, so a date that is added late still starts from its own midnight.
    """

    batch_id: int = -1
    clocks: dict[str, int] = field(default_factory=dict)
    published: dict[str, int] = field(default_factory=dict)
    zone_name: str = UTC_ZONE.name

    @classmethod
    def resumed(cls, entry: Mapping, zone: Zone) -> Progress:
        """Restore progress from a journal entry, which is empty for a new stream."""
        if not entry:
            return cls(zone_name=zone.name)
        progress = cls(
            **{name: entry[name] for name in cls.__dataclass_fields__ if name in entry}
        )
        if progress.zone_name != zone.name:
            raise ValueError(
                f"this stream counts its days in {progress.zone_name}, and can't go on in {zone.name}"
            )
        return progress

    @property
    def zone(self) -> Zone:
        return Zone.named(self.zone_name)

    def with_batch(
        self, batch_id: int, clocks: Iterable[tuple[str, int]], days: Iterable[date]
    ) -> Progress:
        """Return a copy with ``days`` added to the calendar and the named clocks advanced. Clocks never decrease."""
        latest_clocks = dict(sorted([*self.clocks.items(), *clocks]))
        day_starts = {
            str(day): to_epoch(self.zone.period(day, day).start) for day in days
        }
        return replace(
            self,
            batch_id=batch_id,
            clocks=latest_clocks,
            published=day_starts | self.published,
        )

    def published_periods(self) -> list[Period]:
        return merge_periods(
            Period(full_day.start, published_until)
            for _, full_day, published_until in self._days()
        )

    def due(self, closed_until: datetime) -> list[DueBuckets]:
        """Return the closed, unpublished buckets, oldest first, grouped into runs that span no published bucket."""
        runs: list[DueBuckets] = []
        prev_day_pending = False
        for day, full_day, published_until in self._days():
            pending = Period(published_until, min(full_day.end, closed_until))
            if (
                not pending.is_empty
                and prev_day_pending
                and published_until == full_day.start
            ):
                runs[-1] = DueBuckets(
                    Period(runs[-1].period.start, pending.end),
                    [*runs[-1].days, day],
                    self.zone,
                )
            elif not pending.is_empty:
                runs.append(DueBuckets(pending, [day], self.zone))
            prev_day_pending = not pending.is_empty
        return runs

    def after(self, due: DueBuckets) -> Progress:
        end_times = {
            str(day): to_epoch(min(due.zone.period(day, day).end, due.period.end))
            for day in due.days
        }
        return replace(self, published=self.published | end_times)

    def _days(self) -> Iterator[tuple[date, Period, datetime]]:
        zone = self.zone
        for iso_date, published_until in sorted(self.published.items()):
            day = date.fromisoformat(iso_date)
            yield day, zone.period(day, day), from_epoch(published_until)
