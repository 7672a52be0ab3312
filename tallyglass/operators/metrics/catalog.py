"""The catalogue of built-in metrics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.metrics.measures import measure
from tallyglass.sources.schemas import FEED, MESSAGES


@dataclass(frozen=True)
class Metric:
    """A measure from one event log, or the ratio of two of its measures."""

    name: str
    label: str
    log_name: str
    numerator: str
    denominator: str | None = None

    @property
    def is_ratio(self) -> bool:
        return self.denominator is not None

    def value_sql(self, prefix: str = "") -> str:
        """Return SQL that computes the metric from measure columns whose names start with ``prefix``."""
        if self.is_ratio:
            return f"try_divide({prefix}{self.numerator}, {prefix}{self.denominator})"
        return f"double({prefix}{self.numerator})"

    def has_events_sql(self, prefix: str = "") -> str:
        """Return a SQL predicate that is true if the measures include any event from the metric's log."""
        return f"{prefix}{'feed_rows' if self.log_name == FEED else 'messages'} > 0"


CATALOG = {
    metric.name: metric
    for metric in (
        Metric("users_feed", "Feed audience", FEED, "users_feed"),
        Metric("likes", "Like count", FEED, "likes"),
        Metric("views", "View count", FEED, "views"),
        Metric("ctr", "Like rate", FEED, "likes", "views"),
        Metric("lpu", "Likes per user", FEED, "likes", "users_feed"),
        Metric("vpu", "Views per user", FEED, "views", "users_feed"),
        Metric("users_msg", "Active senders", MESSAGES, "users_msg"),
        Metric("messages", "Message count", MESSAGES, "messages"),
        Metric("mpu", "Messages per sender", MESSAGES, "messages", "users_msg"),
    )
}

FEED_COUNTS = ("users_feed", "likes", "views")
CORE_FEED_METRICS = (*FEED_COUNTS, "ctr")
MESSENGER_METRICS = ("users_msg", "messages", "mpu")


def evaluate_catalog(
    activity: DataFrame, keys: Sequence[Column | str], metrics: Iterable[str] = CATALOG
) -> DataFrame:
    """Return a ``value`` per key and ``metric``, omitting keys for which the metric's log has no events."""
    measures = measure(activity, *keys)
    structs = [
        f"struct('{m.name}' AS metric, {m.value_sql()} AS value, {m.has_events_sql()} AS has_events)"
        for m in (CATALOG[name] for name in metrics)
    ]
    unpivoted_df = measures.selectExpr(
        *measures.columns[: len(keys)], f"inline(array({', '.join(structs)}))"
    )
    return unpivoted_df.filter("has_events").drop("has_events")


def metric_label() -> Column:
    """Map the ``metric`` column to its display label, falling back to the name if it isn't in the catalogue."""
    when_clauses = " ".join(
        f"WHEN '{metric.name}' THEN '{metric.label}'" for metric in CATALOG.values()
    )
    return F.expr(f"CASE metric {when_clauses} ELSE metric END")
