"""Custom metrics that analysts define by formula, in addition to the built-in catalogue.

A ``CountMetric`` is computed from sums and distinct counts, and a ``PercentileMetric`` from value frequencies.
Both are mergeable, so events are pre-aggregated before being exploded across slices or windows.
A ``FormulaMetric`` supports any SQL aggregate, at the cost of exploding every event.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyglass.functions.numeric import is_finite
from tallyglass.operators.joins import explode_records
from tallyglass.operators.metrics.slices import (
    LEVEL,
    Slice,
    explode_slices,
    stack_levels,
)
from tallyglass.operators.ranking import exact_quantiles
from tallyglass.periods import any_of
from tallyglass.sizing import compute_partial_sums, repartition_by_keys
from tallyglass.sources.schemas import FEED


class FormulaError(ValueError):
    """Raised when a metric or slice formula can't be evaluated on the given events."""


@dataclass(frozen=True)
class Total:
    """The sum of a SQL expression over events. A boolean expression counts as 1 when true."""

    of: str


@dataclass(frozen=True)
class Distinct:
    """The number of distinct non-null values of a SQL expression."""

    of: str


@dataclass(frozen=True)
class CountMetric:
    """A count over the events of one log, or the ratio of two such counts."""

    name: str
    numerator: Total | Distinct
    denominator: Total | Distinct | None = None
    log_name: str = FEED
    label: str | None = None

    @property
    def is_ratio(self) -> bool:
        return self.denominator is not None

    @property
    def counts(self) -> list[Total | Distinct]:
        return [self.numerator, self.denominator] if self.is_ratio else [self.numerator]


@dataclass(frozen=True)
class PercentileMetric:
    """The exact quantile, at a ``level`` from 0 to 1, of a numeric SQL expression over the events of one log.

    Null and non-finite values are ignored. Like a ratio, it doesn't scale with the length of the period, and
    it is null for a period with no values.
    """

    name: str
    of: str
    level: float
    log_name: str = FEED
    label: str | None = None

    is_ratio = True

    def __post_init__(self) -> None:
        if not 0 <= self.level <= 1:
            raise FormulaError(
                f"metric {self.name}: a percentile lies between 0 and 1, unlike {self.level}"
            )


@dataclass(frozen=True)
class FormulaMetric:
    """A SQL aggregate over one log's events. Unless it is a ratio, it scales with the length of the period."""

    name: str
    formula: str
    is_ratio: bool = False
    log_name: str = FEED
    label: str | None = None

    def aggregate(self) -> Column:
        return F.expr(self.formula).cast("double").alias(self.name)


Formula = CountMetric | PercentileMetric | FormulaMetric


class CountAggregator:
    """Aggregates count metrics, computing each count once even if several metrics share it."""

    def __init__(self, metrics: Sequence[CountMetric]):
        self.metrics = metrics
        counts = dict.fromkeys(count for m in metrics for count in m.counts)
        self._names = {count: f"_count_{i}" for i, count in enumerate(counts)}
        self.members = {
            name: count.of
            for count, name in self._names.items()
            if isinstance(count, Distinct)
        }
        self.amounts = {
            name: count.of
            for count, name in self._names.items()
            if isinstance(count, Total)
        }

    def reduce(
        self,
        events: DataFrame,
        keys: Sequence[Column | str],
        slices: Sequence[Slice],
        n_events: int = 0,
    ) -> DataFrame:
        """Pre-aggregate events per key and slice level.

        Each row holds at most one member (a value of a ``Distinct`` expression) and partial sums of the ``Total``
        expressions. Within an input partition, a member appears in a level only once per combination of its
        levels in the other slices. If ``n_events`` is given, members are distributed over tasks of bounded size.
        """
        key_names = events.select(*keys).columns
        levels = [f"_level_{i}" for i in range(len(slices))]
        index = F.col("_turn")
        members = [
            F.when(index == i, F.expr(sql)).alias(name)
            for i, (name, sql) in enumerate(self.members.items())
        ]
        amounts = [
            F.when(index == 0, F.expr(sql).cast("double")).alias(name)
            for name, sql in self.amounts.items()
        ]
        level_cols = [
            s.level().alias(level) for level, s in zip(levels, slices, strict=True)
        ]
        exploded = (
            events.withColumn(
                "_turn", F.explode(F.lit(list(range(max(1, len(members))))))
            )
            .select(*keys, *level_cols, *members, *amounts, index)
            .filter(any_of([index == 0, *map(F.isnotnull, self.members)]))
        )
        sums = [F.count("*"), *(F.sum(name).alias(name) for name in self.amounts)]
        partials = compute_partial_sums(
            exploded,
            [*key_names, *self.members],
            levels,
            sums,
            n_events if members else 0,
        )
        slice_cols = [
            F.col(level).alias(s.name) for level, s in zip(levels, slices, strict=True)
        ]
        return stack_levels(
            partials, [*key_names, *self.members, *self.amounts], slice_cols
        )

    def sums(self) -> list[Column]:
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in self.amounts]

    def counts(self) -> list[Column]:
        """Return aggregate expressions for all counts. The input must already be deduplicated by member."""
        return [*(F.count(name).alias(name) for name in self.members), *self.sums()]

    def value(self, metric: CountMetric, prefix: str = "") -> Column:
        """Compute the metric from count columns whose names start with ``prefix``."""
        numerator = F.col(prefix + self._names[metric.numerator]).cast("double")
        return (
            F.try_divide(numerator, prefix + self._names[metric.denominator])
            if metric.is_ratio
            else numerator
        )

    def evaluate(
        self, events: DataFrame, keys: Sequence[Column | str], slices: Sequence[Slice]
    ) -> DataFrame:
        group_keys = [*events.select(*keys).columns, *LEVEL]
        dedup_keys = [*group_keys, *self.members]
        n_events = events.count()
        partials = repartition_by_keys(
            self.reduce(events, keys, slices, n_events), dedup_keys, n_events
        )
        deduplicated_df = partials.groupBy(*dedup_keys).agg(F.count("*"), *self.sums())
        values = [self.value(metric).alias(metric.name) for metric in self.metrics]
        return (
            deduplicated_df.groupBy(*group_keys)
            .agg(*self.counts())
            .unpivot(group_keys, values, "metric", "value")
        )


class QuantileAggregator:
    """Aggregates percentile metrics from value counts. Each distinct expression is a ``source``, counted once."""

    def __init__(self, metrics: Sequence[PercentileMetric]):
        self.metrics = metrics
        self.sources = list(
            dict.fromkeys((metric.log_name, metric.of) for metric in metrics)
        )

    def reduce(
        self, events: DataFrame, keys: Sequence[Column | str], slices: Sequence[Slice]
    ) -> DataFrame:
        """Pre-aggregate events into a frequency ``n`` for each ``value``, per key, slice level and source."""
        key_names = events.select(*keys).columns
        levels = [f"_level_{i}" for i in range(len(slices))]
        values = F.posexplode(
            F.array(*[F.expr(sql).cast("double") for _, sql in self.sources])
        )
        level_cols = [
            s.level().alias(level) for level, s in zip(levels, slices, strict=True)
        ]
        finite_df = events.select(
            *keys, *level_cols, values.alias("source", "value")
        ).filter(is_finite("value"))
        value_counts = finite_df.groupBy(*finite_df.columns).agg(
            F.count("*").alias("n")
        )
        slice_cols = [
            F.col(level).alias(s.name) for level, s in zip(levels, slices, strict=True)
        ]
        return stack_levels(
            value_counts, [*key_names, "source", "value", "n"], slice_cols
        )

    def evaluate(
        self,
        value_counts: DataFrame,
        keys: Sequence[str],
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
        n_rows: int = 0,
    ) -> DataFrame:
        """Return a ``value`` per key, slice level and ``metric``. ``expand`` may replicate counts across keys.

        ``n_rows`` is the estimated row count after expansion, used to size the shuffle.
        """
        metric_specs = explode_records(
            dict(
                of=self.sources.index((m.log_name, m.of)),
                metric=m.name,
                level=float(m.level),
            )
            for m in self.metrics
        )

        def assign_groups(df: DataFrame) -> DataFrame:
            return expand(
                df.select("*", metric_specs).filter(F.col("of") == F.col("source"))
            )

        return exact_quantiles(
            value_counts, assign_groups, [*keys, *LEVEL, "metric"], n_rows
        )


def group_metrics_by_kind(metrics: Sequence[Formula]) -> list[list[Formula]]:
    """Split metrics into count, percentile and formula metrics, in that order."""
    return [
        [m for m in metrics if isinstance(m, kind)]
        for kind in (CountMetric, PercentileMetric, FormulaMetric)
    ]


def group_metrics_by_log(
    activity: DataFrame, metrics: Sequence[Formula]
) -> Iterator[tuple[DataFrame, list[Formula]]]:
    """Yield ``(events, metrics)`` for each log that the metrics reference."""
    for log_name in dict.fromkeys(metric.log_name for metric in metrics):
        yield activity.filter(F.col("log_name") == log_name), [
            m for m in metrics if m.log_name == log_name
        ]


def check_formulas(
    events: DataFrame, metrics: Sequence[Formula], slices: Sequence[Slice]
) -> None:
    """Raise a ``FormulaError`` for an unknown column or a malformed formula, without reading any data."""
    for metric in metrics:
        with _wrap_analysis_errors(f"metric {metric.name}"):
            if isinstance(metric, CountMetric):
                events.agg(*[F.count(F.expr(count.of)) for count in metric.counts])
            elif isinstance(metric, FormulaMetric):
                events.agg(metric.aggregate(), F.count("*"))
            elif not isinstance(
                events.agg(F.max(F.expr(metric.of))).schema[0].dataType, NumericType
            ):
                raise FormulaError(f"metric {metric.name}: {metric.of} is not a number")
    for s in slices:
        with _wrap_analysis_errors(f"slice {s.name}"):
            events.select("*", s.level())


def evaluate_formulas(
    events: DataFrame,
    keys: Sequence[Column | str],
    metrics: Sequence[Formula],
    slices: Sequence[Slice],
) -> DataFrame:
    """Return the ``value`` of each ``metric`` for every key and slice level that has events.

    Uses one scan per metric type. Count and percentile metrics also count the events first, to size the shuffles.
    """
    check_formulas(events, metrics, slices)
    count_metrics, percentile_metrics, formula_metrics = group_metrics_by_kind(metrics)
    results = (
        [CountAggregator(count_metrics).evaluate(events, keys, slices)]
        if count_metrics
        else []
    )
    if percentile_metrics:
        aggregator = QuantileAggregator(percentile_metrics)
        value_counts = aggregator.reduce(events, keys, slices)
        results.append(
            aggregator.evaluate(
                value_counts, events.select(*keys).columns, n_rows=events.count()
            )
        )
    if formula_metrics:
        wide_df = (
            explode_slices(events, slices)
            .groupBy(*keys, *LEVEL)
            .agg(*[m.aggregate() for m in formula_metrics])
        )
        group_keys = wide_df.columns[: len(keys) + len(LEVEL)]
        results.append(
            wide_df.unpivot(
                group_keys, [m.name for m in formula_metrics], "metric", "value"
            )
        )
    return reduce(DataFrame.unionByName, results)


@contextmanager
def _wrap_analysis_errors(definition: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        raise FormulaError(
            f"{definition}: {str(error).strip().splitlines()[0]}"
        ) from error
