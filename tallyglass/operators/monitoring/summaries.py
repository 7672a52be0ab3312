"""Mergeable metric summaries for point-in-time evaluation of each bucket as of its close.

A metric on a slice is decomposed into parts: a sum, a distinct count, or a formula's value counts. All parts
share one summary schema, so the same scans serve any number of formulas, and summaries of different
events can be merged with a simple union.

Seven evaluations read each bucket, each at a different bucket age. A row records the minimum age at which it
is visible, and nothing else about its load time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallyglass.functions.clock import CLOSING_DELAY, event_bucket
from tallyglass.functions.numeric import is_finite
from tallyglass.operators.joins import explode_records
from tallyglass.operators.metrics.catalog import Metric
from tallyglass.operators.metrics.formulas import (
    CountMetric,
    Distinct,
    Formula,
    FormulaMetric,
    PercentileMetric,
    QuantileAggregator,
    Total,
    group_metrics_by_kind,
    group_metrics_by_log,
    evaluate_formulas,
)
from tallyglass.operators.metrics.measures import AUDIENCES
from tallyglass.operators.metrics.slices import LEVEL, Slice
from tallyglass.operators.monitoring.formula_windows import (
    scale_baselines_to_bucket,
    pivot_windows,
)
from tallyglass.operators.monitoring.watch_list import WatchList
from tallyglass.operators.monitoring.windows import (
    WINDOW_BUCKETS,
    seasonal_offsets,
    explode_evaluated_buckets,
)
from tallyglass.periods import BUCKET, Period, seconds, within
from tallyglass.sizing import compute_partial_sums, repartition_by_keys

SUMMARY_SCHEMA = "part int, group_level string, bucket_time timestamp, seen_from int, member string, value double, amount double"

_EVALUATION_WINDOW_KEYS = ("bucket_time", "days_ago")
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Frequencies:
    """The value counts of a SQL expression."""

    of: str


@dataclass(frozen=True)
class SummaryPart:
    log_name: str
    count: Total | Distinct | Frequencies
    slice: Slice

    @property
    def definition(self) -> str:
        """A key of everything that determines the summary. It omits names, so a renamed metric or slice keeps its history."""
        levels = self.slice.levels and sorted(self.slice.levels)
        return repr((self.log_name, self.count, self.slice.formula, levels))


class SummarizedMetrics:
    """A watch list's metrics, including catalog metrics, decomposed into summary parts."""

    def __init__(self, watch_list: WatchList):
        self._slices = {slice_.name: slice_ for slice_ in watch_list.slices}
        pairs = dict.fromkeys(
            (self._slices[slice_.name], _as_formula(metric))
            for slice_, metric in watch_list.pairs
        )
        self._parts_of = {
            (slice_, m): [
                SummaryPart(m.log_name, agg, slice_) for agg in _required_counts(m)
            ]
            for slice_, m in pairs
        }
        self._metrics = list(dict.fromkeys(metric for _, metric in pairs))

    @property
    def parts(self) -> list[SummaryPart]:
        return list(
            dict.fromkeys(part for parts in self._parts_of.values() for part in parts)
        )

    def values_at_close(
        self,
        summaries: DataFrame,
        part_ids: Mapping[SummaryPart, int],
        load_activity: Callable[[], DataFrame],
        judged: Sequence[Period],
    ) -> DataFrame:
        """Like ``compute_formula_values``, but using only rows loaded before each evaluated bucket closed.

        Custom SQL aggregates have no mergeable parts, so ``load_activity`` is called only for those.
        """
        count_metrics, percentile_metrics, sql_metrics = group_metrics_by_kind(
            self._metrics
        )
        explode_evaluations = partial(_explode_visible_evaluations, judged=judged)
        window_dfs = []
        if count_metrics:
            window_dfs.append(
                self._of_counts(
                    explode_evaluations(
                        _to_additive_totals(summaries.filter("value IS NULL"))
                    ),
                    part_ids,
                )
            )
        if percentile_metrics:
            aggregator = QuantileAggregator(percentile_metrics)
            counts = self._value_counts(
                summaries.filter("value IS NOT NULL"), part_ids, aggregator
            )
            n_exploded_rows = counts.count() * len(seasonal_offsets())
            window_dfs.append(
                aggregator.evaluate(
                    counts,
                    _EVALUATION_WINDOW_KEYS,
                    explode_evaluations,
                    n_exploded_rows,
                )
            )
        for events, log_metrics in (
            group_metrics_by_log(load_activity(), sql_metrics) if sql_metrics else ()
        ):
            exploded_df = explode_evaluations(
                events.select("*", event_bucket(), _min_visible_age())
            )
            window_dfs.append(
                evaluate_formulas(
                    exploded_df,
                    _EVALUATION_WINDOW_KEYS,
                    log_metrics,
                    list(self._slices.values()),
                )
            )
        return scale_baselines_to_bucket(
            pivot_windows(reduce(DataFrame.unionByName, window_dfs)), self._metrics
        )

    def _of_counts(
        self, exploded_df: DataFrame, part_ids: Mapping[SummaryPart, int]
    ) -> DataFrame:
        part_mappings = explode_records(
            dict(
                of=part_ids[part],
                slice=slice_.name,
                metric=metric.name,
                is_ratio=metric.is_ratio,
                divides=bool(position),
            )
            for (slice_, metric), parts in self._parts_of.items()
            if isinstance(metric, CountMetric)
            for position, part in enumerate(parts)
        )
        amount = F.when(
            F.get("met_from", F.col("place") - 1) <= F.col("age"), 0
        ).otherwise(F.col("amount"))
        numerator, denominator = (
            F.sum(F.when(F.col("divides") == is_denominator, amount))
            for is_denominator in (False, True)
        )
        return (
            exploded_df.select("*", part_mappings)
            .filter(F.col("of") == F.col("part"))
            .groupBy(*_EVALUATION_WINDOW_KEYS, *LEVEL, "metric")
            .agg(
                F.when(
                    F.bool_or("is_ratio"), F.try_divide(numerator, denominator)
                ).otherwise(numerator)
            )
            .toDF(*_EVALUATION_WINDOW_KEYS, *LEVEL, "metric", "value")
        )

    def _value_counts(
        self,
        summaries: DataFrame,
        part_ids: Mapping[SummaryPart, int],
        aggregator: QuantileAggregator,
    ) -> DataFrame:
        part_mappings = explode_records(
            dict(
                own=part_ids[p],
                slice=p.slice.name,
                source=aggregator.sources.index((p.log_name, p.count.of)),
            )
            for p in self.parts
            if isinstance(p.count, Frequencies)
        )
        counts = summaries.select("*", part_mappings).filter("own = part")
        return counts.selectExpr(
            "bucket_time", "seen_from", *LEVEL, "source", "value", "bigint(amount) AS n"
        )


def summarize(
    activity: DataFrame, parts: Mapping[int, SummaryPart], n_events: int = 0
) -> DataFrame:
    """Build ``SUMMARY_SCHEMA`` rows for parts keyed by ID. Events are pre-aggregated before being exploded by slice.

    Every event produces a row in all parts of its log and level, even if the amount is 0. This distinguishes a
    baseline with no events from one whose count is zero.

    Member and value rows grow with event volume and, given ``n_events``, are partitioned into tasks of bounded size.
    The other rows grow only with the time range, so they are aggregated map-side.
    """
    aggregates = list(
        dict.fromkeys((part.log_name, part.count) for part in parts.values())
    )
    slices = list(dict.fromkeys(part.slice for part in parts.values()))
    entries_by_log = [
        F.when(
            F.col("log_name") == log_name,
            F.array(
                *[
                    _summary_entry(activity, i, agg)
                    for i, (source_log, agg) in enumerate(aggregates)
                    if source_log == log_name
                ]
            ),
        )
        for log_name in dict(aggregates)
    ]
    level_cols = [f"level_{i}" for i in range(len(slices))]
    level_exprs = [
        slice_.level().alias(name)
        for name, slice_ in zip(level_cols, slices, strict=True)
    ]
    part_mappings = explode_records(
        dict(
            part=part_id,
            of=aggregates.index((part.log_name, part.count)),
            on=slices.index(part.slice),
        )
        for part_id, part in parts.items()
    )
    entries = activity.select(
        event_bucket(),
        _min_visible_age(),
        *level_exprs,
        F.inline(F.coalesce(*entries_by_log)),
    )
    visible_entries = entries.filter("seen_from IS NOT NULL")
    is_total = F.isnull("member") & F.isnull("value")
    keys = ["bucket_time", "seen_from", "number", "member", "value"]
    amount = F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount")
    return (
        compute_partial_sums(
            visible_entries.filter(~is_total), keys, level_cols, [amount], n_events
        )
        .unionByName(
            visible_entries.filter(is_total).groupBy(*keys, *level_cols).agg(amount)
        )
        .select("*", part_mappings)
        .filter(F.col("of") == F.col("number"))
        .withColumn("group_level", F.array(*level_cols)[F.col("on")])
        .dropna(subset="group_level")
        .select(
            "part",
            "group_level",
            "bucket_time",
            "seen_from",
            "member",
            "value",
            "amount",
        )
    )


def _as_formula(metric: Metric | Formula) -> Formula:
    if not isinstance(metric, Metric):
        return metric
    measures = filter(None, (metric.numerator, metric.denominator))
    aggregates = (
        Distinct("user_id") if name in AUDIENCES else Total(name) for name in measures
    )
    return CountMetric(metric.name, *aggregates, log_name=metric.log_name)


def _required_counts(metric: Formula) -> list[Total | Distinct | Frequencies]:
    if isinstance(metric, FormulaMetric):
        return []
    return (
        [Frequencies(metric.of)]
        if isinstance(metric, PercentileMetric)
        else metric.counts
    )


def _summary_entry(
    activity: DataFrame, agg_index: int, agg: Total | Distinct | Frequencies
) -> Column:
    input_expr = F.expr(agg.of)
    member = F.lit(None)
    value = F.lit(None)
    amount = F.lit(None)
    if isinstance(agg, Total):
        amount = input_expr
    elif isinstance(agg, Frequencies):
        value = F.when(is_finite(input_expr.cast("double")), input_expr)
        amount = F.lit(1)
    elif isinstance(
        activity.select(input_expr).schema[0].dataType, IntegralType | StringType
    ):
        member = input_expr
    else:
        member = F.when(
            input_expr.isNotNull(),
            F.to_json(F.array(input_expr), _LOSSLESS_JSON_OPTIONS),
        )
    return F.struct(F.lit(agg_index), member, value, amount).cast(
        "struct<number: int, member: string, value: double, amount: double>"
    )


def _min_visible_age() -> Column:
    """Return the minimum bucket age, in seconds, at which the row is visible to an evaluation, or null if it never is."""
    lateness = (
        F.unix_seconds("loaded_at")
        - F.unix_seconds(event_bucket())
        - seconds(CLOSING_DELAY)
    )
    ages = sorted(seconds(offset.age) for offset in seasonal_offsets())
    return F.coalesce(*[F.when(lateness < age, age) for age in ages]).alias("seen_from")


def _to_additive_totals(summaries: DataFrame) -> DataFrame:
    """Return per-bucket totals, converting distinct members to amounts that are additive over a window.

    A member is counted in the first bucket of a window where it is visible to the evaluation. For windows starting
    one or two buckets earlier, ``met_from`` holds the minimum ages at which it is already counted in an earlier bucket.
    """
    member_keys = ["member", "part", "group_level"]
    start = F.unix_seconds("bucket_time")
    member_window = Window.partitionBy(*member_keys).orderBy(start)
    already_counted_ages = [
        F.min(start + F.col("seen_from")).over(
            member_window.rangeBetween(-lookback * seconds(BUCKET), -1)
        )
        - start
        for lookback in range(1, WINDOW_BUCKETS)
    ]
    member_rows = summaries.filter("member IS NOT NULL")
    distinct_members = (
        repartition_by_keys(member_rows, member_keys, member_rows.count())
        .groupBy(*member_keys, "bucket_time")
        .agg(F.min("seen_from").alias("seen_from"), F.lit(1.0).alias("amount"))
        .withColumn("met_from", F.array(*already_counted_ages))
    )
    return (
        distinct_members.unionByName(
            summaries.filter("member IS NULL"), allowMissingColumns=True
        )
        .groupBy("part", "group_level", "bucket_time", "seen_from", "met_from")
        .agg(F.sum("amount").alias("amount"))
    )


def _explode_visible_evaluations(
    rows: DataFrame, judged: Sequence[Period]
) -> DataFrame:
    return explode_evaluated_buckets(rows).filter(
        (F.col("age") >= F.col("seen_from")) & within("bucket_time", judged)
    )
