"""Slices: dimensions that group events into levels, such as operating system or city."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = ("slice", "group_level")


@dataclass(frozen=True)
class Slice:
    """A dimension defined by a SQL expression for an event's level and an optional allowlist of levels.

    An event whose level is null or not in the allowlist is excluded from this slice only.
    """

    name: str
    formula: str
    levels: tuple[str, ...] | None = None

    def level(self) -> Column:
        level = F.expr(self.formula).cast("string")
        allowed_level = (
            level if self.levels is None else F.when(level.isin(*self.levels), level)
        )
        return allowed_level.alias(self.name)


TOTAL = Slice("total", "'total'", ("total",))
OS = Slice("os", "os", ("iOS", "Android"))
ANY_OS = Slice("os", "os")
CITY = Slice("city", "city")

MONITORED_SLICES = (TOTAL, OS)


def explode_slices(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Repeat each row for every slice it belongs to, adding ``slice`` and ``group_level``."""
    return stack_levels(df, df.columns, [s.level() for s in slices])


def stack_levels(
    df: DataFrame, id_columns: Sequence[str], level_columns: Sequence[Column | str]
) -> DataFrame:
    """Unpivot level columns, each named after its slice, and drop null levels."""
    unpivoted = df.unpivot(list(id_columns), list(level_columns), *LEVEL)
    return unpivoted.filter(F.col("group_level").isNotNull())


def with_listed_levels(df: DataFrame, slices: Sequence[Slice]) -> DataFrame:
    """Repeat each row for every listed level, whether or not that level has events."""
    slice_structs = [
        F.struct(F.lit(s.name).alias("slice"), F.lit(list(s.levels)).alias("levels"))
        for s in slices
    ]
    by_slice = df.select("*", F.inline(F.array(*slice_structs)))
    return by_slice.withColumn("group_level", F.explode("levels")).drop("levels")
