"""Two-baseline detector: a bucket is anomalous if it deviates from both its day-ago and week-ago baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numeric import deviation
from tallyglass.operators.monitoring.baselines import VALUE_COLUMNS
from tallyglass.operators.monitoring.windows import BASELINE_DAYS

DIFF_COLUMNS = tuple(f"day_{days}_diff" for days in BASELINE_DAYS)

# The detector's default threshold, and the higher one used by the standard monitors.
DEFAULT_THRESHOLD = 0.3
STANDARD_THRESHOLD = 0.5


def with_diffs(values: DataFrame) -> DataFrame:
    """Add the deviation of the current value from each baseline."""
    current, *baselines = map(F.col, VALUE_COLUMNS)
    diffs = [deviation(current, baseline) for baseline in baselines]
    return values.withColumns(dict(zip(DIFF_COLUMNS, diffs, strict=True)))


def severity() -> Column:
    """Return the smaller of a row's deviations, which is the highest threshold at which it is anomalous.

    The result is null if the value lies between the baselines, or if any input is null or NaN.
    """
    current = VALUE_COLUMNS[0]
    baselines = ", ".join(VALUE_COLUMNS[1:])
    diffs = ", ".join(DIFF_COLUMNS)
    outside_baselines = (
        f"({current} < least({baselines}) OR {current} > greatest({baselines}))"
    )
    validity_checks = [
        f"{name} IS NOT NULL AND NOT isnan({name})"
        for name in (*VALUE_COLUMNS, *DIFF_COLUMNS)
    ]
    return F.expr(
        f"if({' AND '.join([outside_baselines, *validity_checks])}, least({diffs}), null)"
    )


def is_anomalous(threshold: Column | float = DEFAULT_THRESHOLD) -> Column:
    return F.coalesce(severity() >= threshold, F.lit(False))
