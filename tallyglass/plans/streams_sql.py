"""Batch queries in DuckDB SQL that reproduce the final output of the streaming jobs."""

from tallyglass.plans.common_sql import (
    COUNTS,
    EVENTS,
    IS_MONITORED_LEVEL,
    ON_TIME,
    explode_slices,
    deviation,
    divide,
    grid,
    local_grid,
)
from tallyglass.plans.detectors_sql import (
    FEED_COUNTS,
    delay_monitor_log_sql,
    formula_monitor_log_sql,
    iqr_verdicts_cte,
    monitor_log,
    series_cte,
)

_MONITORED_EVENTS = f"{explode_slices('feed_events')} WHERE {IS_MONITORED_LEVEL}"
_LOADED_SAME_DAY = "loaded_at::DATE = event_date"

RUNNING_ROLLUP = f"""
WITH {EVENTS}
SELECT *, {divide("likes", "views")} AS ctr
FROM (SELECT bucket_time, {COUNTS} FROM app_events GROUP BY ALL)"""

SLIDING_BASELINES = f"""
WITH {EVENTS}
SELECT window_start, slice, group_level, users_feed / 3 AS users_baseline,
       likes / 3 AS likes_baseline, views / 3 AS views_baseline,
       {divide("likes", "views")} AS ctr_baseline
FROM (
    SELECT window_start, slice, group_level, {COUNTS}
    FROM (
        SELECT *, bucket_time - unnest([0, 15, 30]) * INTERVAL 1 MINUTE AS window_start
        FROM {_MONITORED_EVENTS}
    ) GROUP BY ALL
)"""

MATCHED_USERS = f"""
WITH {EVENTS}
SELECT event_date, user_id, min(event_time) FILTER (log_name = 'feed') AS first_feed_time,
       min(event_time) FILTER (log_name = 'messages') AS first_message_time
FROM app_events GROUP BY ALL HAVING count(DISTINCT log_name) = 2"""

CLOSED_BUCKETS = f"""
WITH {EVENTS}
SELECT * EXCLUDE (users_msg, messages)
FROM (SELECT bucket_time, slice, group_level, {COUNTS} FROM {_MONITORED_EVENTS} AND {ON_TIME} GROUP BY ALL)"""

IQR_EVALUATIONS_AT_CLOSE = f"""
WITH {EVENTS}, on_time AS (FROM feed_events WHERE {ON_TIME}),
{series_cte("on_time", grid("on_time"), FEED_COUNTS)}, {iqr_verdicts_cte()}
SELECT bucket_time, metric, value::BIGINT AS value, lower_bound, upper_bound, is_alert
FROM iqr_verdicts"""

DAY_AGO_EVALUATIONS_AT_CLOSE = f"""
WITH {EVENTS}
SELECT *, {deviation("value", "day_ago_value")} AS deviation,
       if(deviation > 0.1 + 1e-9, 1, 0) AS is_alert
FROM (
    SELECT t AS bucket_time, count(DISTINCT user_id) FILTER (source = t) AS value,
           nullif(count(DISTINCT user_id) FILTER (source < t), 0) AS day_ago_value
    FROM (
        SELECT bucket_time AS t, unnest([t, t - INTERVAL 1 DAY]) AS source
        FROM {grid(f"feed_events WHERE {_LOADED_SAME_DAY}")}
    )
    LEFT JOIN feed_events e ON e.bucket_time = source AND loaded_at < t + INTERVAL 30 MINUTE
    GROUP BY t
)"""

_LIVE_GRID = grid(f"app_events WHERE {_LOADED_SAME_DAY}", first_slot=4)
_LOADED_BY_CLOSE = "loaded_at < t + INTERVAL 30 MINUTE"

EVALUATIONS_AT_CLOSE = f"""
SELECT bucket_time, slice, group_level, metric, day_0_value, day_1_value, day_7_value, is_alert
FROM ({monitor_log(_LIVE_GRID, visible=_LOADED_BY_CLOSE)})"""

FORMULA_EVALUATIONS_AT_CLOSE = formula_monitor_log_sql(_LIVE_GRID, _LOADED_BY_CLOSE)

DELAY_EVALUATIONS_AT_CLOSE = delay_monitor_log_sql(_LIVE_GRID, _LOADED_BY_CLOSE)

_LEVEL_GRID = f"""(
    SELECT *, unnest((SELECT list(bucket_time) FROM {local_grid("on_time")})) AS bucket_time
    FROM (SELECT DISTINCT slice, group_level FROM on_time)
)"""

IQR_ALERTS_BY_LEVEL = f"""
WITH {EVENTS}, on_time AS (FROM {explode_slices("app_events")} WHERE slice <> 'os' AND {ON_TIME}),
{series_cte("on_time", _LEVEL_GRID, keys="slice, group_level,")}, {iqr_verdicts_cte("slice, group_level, metric")}
SELECT bucket_time, (bucket_time + INTERVAL 3 HOUR)::DATE AS business_date, slice, group_level, metric, value,
       lower_bound, upper_bound
FROM iqr_verdicts WHERE is_alert = 1"""
