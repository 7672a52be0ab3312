"""Format alert messages and route them to their owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import format_decimal, percent_text
from tallyglass.operators.metrics.catalog import metric_label
from tallyglass.operators.metrics.slices import LEVEL, TOTAL
from tallyglass.sources.alert_log import EVALUATION_KEY
from tallyglass.zones import UTC_ZONE, Zone

ALERT_DASHBOARD = "https://charts.example.com/alerts"


def get_fired_alerts(log: DataFrame) -> DataFrame:
    """Return fired alerts, deduplicated by evaluation key."""
    grouped_alerts = log.filter("is_alert = 1").groupBy(*EVALUATION_KEY)
    return grouped_alerts.agg(F.min("metric_name").alias("metric_name"))


def route_alerts(
    alerts: DataFrame,
    owners: DataFrame,
    links: DataFrame,
    dashboard_url: str = ALERT_DASHBOARD,
) -> DataFrame:
    """Build a ``message`` with the chart link and metric and slice owners for each already deduplicated alert."""

    def join_owner(df: DataFrame, kind: str) -> DataFrame:
        # Both lookups read the whole table with the same join key, so they reuse a single copy of it.
        owner_lookup = owners.select(
            F.array("kind", "name").alias("subject"),
            F.col("owner").alias(f"{kind}_owner"),
        )
        return df.withColumn("subject", F.array(F.lit(kind), kind)).join(
            owner_lookup, "subject", "left"
        )

    charts = links.select("slice", "metric", F.col("url").alias("chart_url"))
    mentions = F.concat_ws(" ", "metric_owner", "slice_owner")
    lines = [
        F.concat("metric_name", F.lit(" is far from both yesterday and last week.")),
        F.when(
            F.col("slice") != TOTAL.name,
            F.format_string("In %s: %s", "slice", "group_level"),
        ),
        F.concat(F.lit("Chart: "), "chart_url"),
        F.lit(f"Dashboard: {dashboard_url}"),
        F.when(mentions != "", F.concat(F.lit("Please take a look: "), mentions)),
    ]
    return (
        alerts.join(charts, ["slice", "metric"], "left")
        .transform(join_owner, "metric")
        .transform(join_owner, "slice")
        .select(
            *EVALUATION_KEY,
            "chart_url",
            "metric_owner",
            "slice_owner",
            mentions.alias("mentions"),
            F.concat_ws("\n", *lines).alias("message"),
        )
    )


def format_iqr_messages(evaluations: DataFrame, zone: Zone = UTC_ZONE) -> DataFrame:
    """Filter the IQR detector's evaluations to alerts and add a ``message`` column."""
    return _messages(
        evaluations,
        zone,
        "left its recent range",
        "Drop from the bucket before",
        "drop_vs_previous",
    )


def format_day_ago_messages(evaluations: DataFrame, zone: Zone = UTC_ZONE) -> DataFrame:
    """Filter the day-ago detector's evaluations to alerts and add a ``message`` column."""
    return _messages(
        evaluations,
        zone,
        "differs from yesterday",
        "Deviation from yesterday",
        "deviation",
    )


def _messages(
    evaluations: DataFrame, zone: Zone, reason: str, change_label: str, change_col: str
) -> DataFrame:
    def format_line(label: str, text: Column) -> Column:
        return F.concat(F.lit(f"{label}: "), F.coalesce(text, F.lit("undefined")))

    lines = [
        F.concat(metric_label(), F.lit(f" {reason}.")),
        format_line("Metric", F.col("metric")),
        *(
            [format_line("Level", F.concat_ws("/", *LEVEL))]
            if "slice" in evaluations.columns
            else []
        ),
        format_line("Time", zone.time_text("bucket_time")),
        format_line("Current value", format_decimal(F.col("value"))),
        format_line(change_label, percent_text(F.col(change_col) * 100)),
    ]
    return evaluations.filter("is_alert = 1").withColumn(
        "message", F.concat_ws("\n", *lines)
    )
