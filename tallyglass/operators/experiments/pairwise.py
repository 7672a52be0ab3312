"""Pairwise tests between experiment groups. Only groups are paired, never individual units."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.experiments.significance import (
    WELCH_COLUMNS,
    mann_whitney_test,
    moments,
    with_welch,
)
from tallyglass.session import materialize

_PAIR_KEYS = ["metric", "control_group", "treatment_group"]


def unpivot_unit_metrics(units: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot per-unit metric columns to long format: ``exp_group``, ``metric`` and ``value``."""
    metric_columns = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return units.unpivot("exp_group", metric_columns, "metric", "value")


def welch_between_groups(units: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Run Welch's t-test per metric and pair of groups, using the lower group ID as the control."""
    grouped = unpivot_unit_metrics(units, metrics).groupBy("metric", "exp_group")
    summaries = grouped.agg(moments("value").alias("summary"))
    return with_welch(_pair_groups(summaries)).select(*_PAIR_KEYS, *WELCH_COLUMNS)


def mann_whitney_between_groups(units: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Run the Mann-Whitney U test per metric and pair of groups, using the lower group ID as the control."""
    frequencies = materialize(
        unpivot_unit_metrics(units, metrics)
        .groupBy("metric", "exp_group", "value")
        .agg(F.count("*").alias("n_units"))
    )
    group_sizes = frequencies.groupBy("metric", "exp_group").agg(
        F.sum("n_units").alias("summary")
    )
    pairs = _pair_groups(group_sizes).select(*_PAIR_KEYS)
    is_control = F.col("exp_group") == F.col("control_group")
    samples = (
        pairs.withColumn(
            "exp_group", F.explode(F.array("control_group", "treatment_group"))
        )
        .join(frequencies, ["metric", "exp_group"])
        .withColumns({"in_control": is_control, "in_treatment": ~is_control})
    )
    test_results = mann_whitney_test(samples, _PAIR_KEYS, weight="n_units")
    return pairs.join(test_results, _PAIR_KEYS, "left").fillna(
        0, ["n_control", "n_treatment"]
    )


def _pair_groups(summaries: DataFrame) -> DataFrame:
    """Self-join on ``metric`` to pair each group's one-row ``summary`` with that of every higher group ID."""
    control, treatment = (
        summaries.withColumnsRenamed({"exp_group": f"{side}_group", "summary": side})
        for side in ("control", "treatment")
    )
    return control.join(treatment, "metric").filter("control_group < treatment_group")
