"""Experiment definitions and their units of analysis: one row per group and user."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.clock import utc_date
from tallyglass.operators.joins import broadcast_if_small
from tallyglass.periods import EMPTY_PERIOD, Period
from tallyglass.session import create_local_df, materialize
from tallyglass.sources.schemas import EXPERIMENTS

# An arm is one group of one experiment. Both flags are set if the experiment compares a group with itself.
SIDES = ("in_control", "in_treatment")
ARM = ("experiment_id", "exp_group", *SIDES)
UNIT = ("experiment_id", "exp_group", "user_id")


@dataclass(frozen=True)
class Ratio:
    """A metric that divides one per-unit count by another."""

    numerator: str
    denominator: str

    @property
    def columns(self) -> tuple[str, str]:
        return self.numerator, self.denominator

    def per_unit(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)

    def totals(self) -> list[Column]:
        return [F.sum(column).alias(column) for column in self.columns]

    def overall(self, weight: Column | int = 1) -> Column:
        """Return an aggregate expression for the ratio of the weighted totals."""
        return F.try_divide(*[F.sum(F.col(column) * weight) for column in self.columns])

    def smoothed(self, prior: Column, strength: float) -> Column:
        """Smooth the unit's ratio by adding ``strength`` pseudo-observations at the ``prior`` rate."""
        return F.try_divide(
            F.col(self.numerator) + strength * prior, F.col(self.denominator) + strength
        )

    def linearized(self, rate: Column) -> Column:
        """Return the linearized metric, ``numerator - rate * denominator`` (Budylin et al., WSDM 2018)."""
        return F.col(self.numerator) - rate * F.col(self.denominator)


CTR = Ratio("likes", "views")


def aggregate_units(
    activity: DataFrame, *keys: Column | str, ratio: Ratio = CTR
) -> DataFrame:
    """Sum the ratio's two counts per key and user. A user in several groups is a separate unit in each."""
    return activity.groupBy(*keys, "user_id").agg(*ratio.totals())


def aggregate_group_units(
    activity: DataFrame, groups: Sequence[int] | None = None
) -> DataFrame:
    """Compute likes, views and ``ctr`` per unit for the given groups (all groups by default)."""
    group_filter = (
        F.col("exp_group").isNotNull()
        if groups is None
        else F.col("exp_group").isin(*groups)
    )
    return aggregate_units(activity.filter(group_filter), "exp_group").withColumn(
        "ctr", CTR.per_unit()
    )


def aggregate_cells(
    units: DataFrame, keys: Sequence[str], ratio: Ratio = CTR
) -> DataFrame:
    """Aggregate units with identical counts into one row (a cell), with their frequency as ``n_units``.

    Such units are interchangeable in every statistic, and the cell count grows far more slowly than the user
    count. Resampling and model fitting therefore run on cells, which are checkpointed for repeated passes.
    """
    return materialize(
        units.groupBy(*keys, *ratio.columns).agg(F.count("*").alias("n_units"))
    )


@dataclass(frozen=True)
class Experiments:
    """Control/treatment group pairs, each with its own date range. ``period`` spans all of the ranges."""

    table: DataFrame
    count: int
    period: Period

    @classmethod
    def from_table(cls, table: DataFrame) -> Experiments:
        table = EXPERIMENTS.check(table).select(*EXPERIMENTS.columns)
        count, first_date, last_date = table.agg(
            F.count("*"), F.min("first_date"), F.max("last_date")
        ).first()
        return cls(
            table,
            count,
            Period.of_dates(first_date, last_date) if count else EMPTY_PERIOD,
        )

    @classmethod
    def of_pairs(
        cls, spark: SparkSession, pairs: Sequence[tuple[int, int]], period: Period
    ) -> Experiments:
        """Create unregistered experiments from (control, treatment) pairs that share one period."""
        dates = period.first_date, period.last_date
        rows = [
            (experiment_id, *pair, *dates)
            for experiment_id, pair in enumerate(pairs, start=1)
        ]
        return cls(create_local_df(spark, rows, EXPERIMENTS.ddl), len(rows), period)

    @property
    def max_arms(self) -> int:
        return 2 * self.count

    def enrol(self, activity: DataFrame) -> DataFrame:
        """Join each event to every arm matching its group and date. Supports batch and streaming input."""
        group_expr = "explode(array_distinct(array(control_group, treatment_group))) AS exp_group"
        arms = self.table.selectExpr("*", group_expr).selectExpr(
            "* EXCEPT (control_group, treatment_group)",
            "exp_group = control_group AS in_control",
            "exp_group = treatment_group AS in_treatment",
        )
        joined_df = activity.join(broadcast_if_small(arms, self.max_arms), "exp_group")
        return joined_df.filter(
            utc_date("event_time").between(F.col("first_date"), F.col("last_date"))
        )

    def units(self, activity: DataFrame, ratio: Ratio = CTR) -> DataFrame:
        return aggregate_units(self.enrol(activity), *ARM, ratio=ratio)

    def complete(self, results: DataFrame, cases: Column | None = None) -> DataFrame:
        """Fill in missing result rows for every experiment, with zero counts where it had no units.

        If each experiment has several rows, ``cases`` is a generator expression for the additional key columns.
        """
        # Aliasing creates a new attribute, which avoids an ambiguous self-join column in a micro-batch.
        experiment_id = F.col("experiment_id").alias("experiment_id")
        expected_keys = self.table.select(
            experiment_id, *([] if cases is None else [cases])
        )
        count_cols = [name for name, dtype in results.dtypes if dtype == "bigint"]
        return expected_keys.join(results, expected_keys.columns, "left").fillna(
            0, count_cols
        )

    def by_pair(self, results: DataFrame) -> DataFrame:
        """Key results by control and treatment group instead of by ``experiment_id``."""
        pairs = self.table.select("experiment_id", "control_group", "treatment_group")
        return (
            broadcast_if_small(pairs, self.count)
            .join(results, "experiment_id")
            .drop("experiment_id")
        )
