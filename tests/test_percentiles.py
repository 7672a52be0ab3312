import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallyglass.jobs import monitor
from tallyglass.operators.metrics.formulas import FormulaError, PercentileMetric
from tallyglass.operators.metrics.slices import TOTAL
from tallyglass.operators.monitoring.formula_windows import compute_formula_values
from tallyglass.operators.monitoring.watch_list import Monitor
from tallyglass.operators.monitoring.windows import DAYS_AGO, seasonal_offsets
from tallyglass.periods import BUCKET
from tallyglass.session import create_local_df
from tests.building import parse_utc
from tests.work import recorded_work

START = parse_utc("2024-01-01")
QUANTILE_LEVELS = (0, 0.25, 0.5, 0.95, 1)


def test_percentiles_match_numpy_and_events_are_aggregated_before_expansion(spark):
    rng = random.Random(0)
    values_by_window = defaultdict(list)
    samplers = [
        lambda: rng.gauss(0, 1e-4),
        lambda: rng.lognormvariate(0, 9),
        lambda: float(rng.randrange(-2, 3)),
    ]
    events = [
        (START + n * BUCKET, rng.choice(samplers)())
        for n in [0, 1, 1] + [2] * 400 + [6] * 57
    ]
    for event_time, value in events:
        for offset in seasonal_offsets():
            values_by_window[event_time + offset.age, offset.days_ago].append(value)

    invalid_events = [
        (START + 4 * BUCKET, value) for value in (None, math.nan, math.inf)
    ]
    activity_df = create_local_df(
        spark, events + invalid_events, "event_time timestamp, x double"
    )
    activity_df = activity_df.selectExpr("*", "'feed' AS log_name")
    with recorded_work(spark) as work:
        result_df = compute_formula_values(
            activity_df,
            [TOTAL],
            [PercentileMetric(str(level), "x", level) for level in QUANTILE_LEVELS],
        )
    actual = {
        (row["bucket_time"], days, row["metric"]): value
        for row in result_df.toArrow().to_pylist()
        for days in DAYS_AGO
        if (value := row[f"day_{days}_value"]) is not None
    }
    expected = {
        (*window, str(level)): np.quantile(values, level)
        for window, values in values_by_window.items()
        for level in QUANTILE_LEVELS
    }
    assert actual == pytest.approx(expected, rel=1e-12)

    [agg_plan] = work.plans
    assert "HashAggregate" in agg_plan and not re.search(r"stack\(|Window", agg_plan)
    assert (
        "event_time" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    )


@pytest.mark.parametrize(
    ("of", "level"),
    [("post_id", 1.5), ("post_id", math.nan), ("nothing", 0.5), ("city", 0.5)],
)
def test_invalid_percentile_is_rejected_before_any_write(awkward, store, of, level):
    with pytest.raises(FormulaError, match="metric typical"):
        monitor.judge_new_buckets(
            awkward,
            store,
            [Monitor(1, TOTAL, (PercentileMetric("typical", of, level),))],
        )
    assert not store.exists("")
