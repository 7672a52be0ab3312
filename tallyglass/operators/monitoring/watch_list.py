"""Monitor configuration for the two-baseline detector, defined in code or in a settings table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.numeric import ZERO_TOLERANCE
from tallyglass.operators.joins import SHORT_TEXT_BYTES, row_weight
from tallyglass.operators.metrics.catalog import (
    CATALOG,
    CORE_FEED_METRICS,
    MESSENGER_METRICS,
    Metric,
    metric_label,
)
from tallyglass.operators.metrics.formulas import Formula, check_formulas
from tallyglass.operators.metrics.slices import ANY_OS, CITY, OS, TOTAL, Slice
from tallyglass.operators.monitoring.seasonal import (
    DEFAULT_THRESHOLD,
    STANDARD_THRESHOLD,
)
from tallyglass.session import create_local_df, get_shuffle_partitions
from tallyglass.sources.activity import to_activity
from tallyglass.sources.schemas import EVENT_LOGS

KNOWN_SLICES = {slice_.name: slice_ for slice_ in (TOTAL, ANY_OS, CITY)}

_COLUMNS = (
    "monitor_id bigint, slice string, listed_as string, metric string, metric_name string, is_ratio boolean, "
    "threshold double"
)


@dataclass(frozen=True)
class Monitor:
    """Metrics to monitor on the listed levels of one slice, given as catalog names or formulas.

    ``slack`` is a tolerance subtracted from the threshold, so that rounding error doesn't decide an exact tie.
    """

    monitor_id: int
    slice: Slice
    metrics: tuple[str | Formula, ...]
    threshold: float = DEFAULT_THRESHOLD
    slack: float = ZERO_TOLERANCE

    def __post_init__(self) -> None:
        if not isinstance(self.slice, Slice) or not self.slice.levels:
            raise ValueError(
                f"monitor {self.monitor_id} needs a slice that lists its levels, not {self.slice!r}"
            )
        for metric in self.metrics:
            if metric not in CATALOG and not (
                isinstance(metric, Formula) and metric.log_name in EVENT_LOGS
            ):
                raise ValueError(
                    f"monitor {self.monitor_id} names unknown metric {metric!r}"
                )

    @property
    def least_deviation(self) -> float:
        return self.threshold - self.slack

    @property
    def definitions(self) -> list[Metric | Formula]:
        return [CATALOG.get(metric, metric) for metric in dict.fromkeys(self.metrics)]


# Halving is exact in floating point, so the standard threshold of 0.5 needs no tolerance.
STANDARD_MONITORS = (
    Monitor(1, TOTAL, CORE_FEED_METRICS, STANDARD_THRESHOLD, slack=0),
    Monitor(2, OS, CORE_FEED_METRICS, STANDARD_THRESHOLD, slack=0),
    Monitor(3, TOTAL, MESSENGER_METRICS, STANDARD_THRESHOLD, slack=0),
)


@dataclass(frozen=True)
class WatchList:
    """Monitored series: ``rows`` has one row per monitor, level and metric, and ``pairs`` the distinct (slice, metric) pairs.

    ``weight`` estimates the size in rows, counting a row with a long level name as several.
    """

    rows: DataFrame
    weight: int
    pairs: Sequence[tuple[Slice, Metric | Formula]]

    @classmethod
    def of(
        cls, spark: SparkSession, monitors: Sequence[Monitor] | WatchList
    ) -> WatchList:
        if isinstance(monitors, WatchList):
            return monitors
        pairs = list(
            dict.fromkeys(
                (m.slice, metric) for m in monitors for metric in m.definitions
            )
        )
        _check_unique_names("metric", {(metric.name, metric) for _, metric in pairs})
        _check_unique_names(
            "slice",
            {
                (slice_.name, slice_.formula)
                for slice_ in (TOTAL, *(m.slice for m in monitors))
            },
        )
        rows = [
            (
                monitor.monitor_id,
                monitor.slice.name,
                level,
                m.name,
                m.label or m.name,
                m.is_ratio,
                monitor.least_deviation,
            )
            for monitor in monitors
            for level in dict.fromkeys(monitor.slice.levels)
            for m in monitor.definitions
        ]
        weight = sum(
            1 + len(level.encode()) // SHORT_TEXT_BYTES for _, _, level, *_ in rows
        )
        return cls(create_local_df(spark, rows, _COLUMNS).coalesce(1), weight, pairs)

    @classmethod
    def from_specs(cls, specs: DataFrame) -> WatchList:
        """Build a watch list from a settings table of any size, skipping what ``find_unknown_references`` reports."""
        series_df = (
            specs.withColumn(
                "listed_as",
                F.explode(F.array_distinct(F.array_compact("group_levels"))),
            )
            .withColumn("metric", F.explode(F.array_distinct("metrics")))
            .filter(F.col("slice").isin(*KNOWN_SLICES) & F.col("metric").isin(*CATALOG))
            .select(
                "monitor_id",
                "slice",
                "listed_as",
                "metric",
                metric_label().alias("metric_name"),
                F.col("metric")
                .isin([name for name in CATALOG if CATALOG[name].is_ratio])
                .alias("is_ratio"),
                (
                    F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD)) - ZERO_TOLERANCE
                ).alias("threshold"),
            )
        )
        weight, name_pairs = series_df.agg(
            F.sum(row_weight("listed_as")), F.collect_set(F.struct("slice", "metric"))
        ).first()
        pairs = [
            (KNOWN_SLICES[slice_name], CATALOG[metric_name])
            for slice_name, metric_name in sorted(name_pairs)
        ]
        # Repartition explicitly: the rows are few now, but each is later exploded into one row per bucket.
        repartitioned_df = series_df.repartition(
            get_shuffle_partitions(specs.sparkSession),
            "monitor_id",
            "listed_as",
            "metric",
        )
        return cls(repartitioned_df, weight or 0, pairs)

    @property
    def slices(self) -> list[Slice]:
        """The total slice and each distinct monitored slice, with levels merged so that one scan covers them all."""
        slices = {TOTAL.name: TOTAL}
        for slice_, _ in self.pairs:
            existing = slices.setdefault(slice_.name, slice_)
            if slice_.levels and existing is not TOTAL:
                slices[slice_.name] = replace(
                    existing,
                    levels=tuple(dict.fromkeys(existing.levels + slice_.levels)),
                )
        return list(slices.values())

    @property
    def built_in(self) -> list[str]:
        return list(
            dict.fromkeys(
                metric.name for _, metric in self.pairs if isinstance(metric, Metric)
            )
        )

    @property
    def formulas(self) -> list[Formula]:
        return list(
            dict.fromkeys(
                metric for _, metric in self.pairs if isinstance(metric, Formula)
            )
        )

    def checked_on(self, logs: Mapping[str, DataFrame]) -> WatchList:
        """Validate and return this list. Raise ``FormulaError`` if a metric or slice can't be evaluated on its log."""
        for log_name, log_df in logs.items():
            pairs = [
                (slice_, metric)
                for slice_, metric in self.pairs
                if metric.log_name == log_name
            ]
            formulas = {metric for _, metric in pairs if isinstance(metric, Formula)}
            check_formulas(
                to_activity({log_name: log_df}),
                list(formulas),
                list({slice_ for slice_, _ in pairs}),
            )
        return self

    def measured(self) -> DataFrame:
        """Return the rows with ``group_level`` added. The total slice has a single level, regardless of its listed name."""
        is_total = F.col("slice") == TOTAL.name
        return self.rows.withColumn(
            "group_level",
            F.when(is_total, TOTAL.levels[0]).otherwise(F.col("listed_as")),
        )

    def by_series(self) -> WatchList:
        """Deduplicate by series, keeping the lowest threshold across monitors."""
        series_cols = self.rows.drop("monitor_id", "threshold").columns
        return replace(
            self,
            rows=self.rows.groupBy(*series_cols).agg(
                F.min("threshold").alias("threshold")
            ),
        )


def find_unknown_references(specs: DataFrame) -> Iterator[str]:
    """Yield a message for each unknown slice or metric referenced in a settings table."""
    unknown_names = {
        "slice": F.array_except(F.array("slice"), F.lit(list(KNOWN_SLICES))),
        "metric": F.array_except("metrics", F.lit(list(CATALOG))),
    }
    unpivoted_df = specs.unpivot(
        "monitor_id",
        [names.alias(kind) for kind, names in unknown_names.items()],
        "kind",
        "names",
    )
    for monitor_id, kind, name in unpivoted_df.select(
        "monitor_id", "kind", F.explode("names")
    ).toLocalIterator():
        yield f"monitor {monitor_id} names unknown {kind} {name!r}"


def _check_unique_names(kind: str, definitions: set[tuple[str, object]]) -> None:
    names = [name for name, _ in definitions]
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise ValueError(f"{kind} {duplicates[0]!r} has several definitions")
