"""The three anomaly detectors in DuckDB SQL."""

from tallyglass.plans.common_sql import (
    AS_OF,
    CATALOG,
    COUNTS,
    EVENTS,
    LAST_CLOSED,
    LOGGED,
    METRIC_VALUE,
    TODAY,
    bucket,
    explode_slices,
    deviation,
    divide,
    fired_alerts_cte,
    grid,
    snap_to_zero,
)
from tallyglass.plans.metrics_sql import CONTENT_METRICS, UNPIVOT_CONTENT_METRICS

FEED_COUNTS = "['users_feed', 'likes', 'views']"
_ROLLUP_METRICS = "['users_feed', 'likes', 'views', 'users_msg', 'messages', 'ctr_pct']"
_SINCE_YESTERDAY = f"""(
    SELECT unnest(generate_series(({TODAY} - 1)::TIMESTAMP, {LAST_CLOSED}, INTERVAL 15 MINUTE))
        AS bucket_time
)"""
_SERIES_KEYS = "slice, group_level, metric"


def series_cte(
    events: str, buckets: str, metrics: str = _ROLLUP_METRICS, keys: str = ""
) -> str:
    """Build the ``series`` CTE: each metric's value per bucket. Non-empty ``keys`` must end with a comma."""
    return f"""
series AS (
    SELECT {keys} bucket_time, metric, {METRIC_VALUE} AS value,
           if(metric IN ('users_msg', 'messages'), messages, users_feed) > 0 AS has_events
    FROM (
        SELECT *, unnest({metrics}) AS metric
        FROM (
            SELECT {keys} bucket_time, {COUNTS}
            FROM {buckets} LEFT JOIN {events} USING ({keys} bucket_time) GROUP BY ALL
        )
    )
)"""


def iqr_verdicts_cte(keys: str = "metric", minutes_ahead: int = 0) -> str:
    """Build the ``iqr_verdicts`` CTE: ``series`` with quartiles, bounds and alert flags."""

    def join_at_offsets(offsets: str, table: str) -> str:
        return f"""(
            SELECT {keys}, bucket_time AS judged,
                   bucket_time + unnest({offsets}) * INTERVAL 1 MINUTE AS bucket_time
            FROM series
        ) JOIN {table} USING ({keys}, bucket_time)"""

    return f"""
quartiles AS (
    SELECT {keys}, judged AS bucket_time, quantile_cont(value, 0.25) AS q25,
           quantile_cont(value, 0.75) AS q75
    FROM {join_at_offsets("[-60, -45, -30, -15]", "series")} GROUP BY ALL HAVING count(value) = 4
),
bounds AS (
    SELECT {keys}, judged AS bucket_time, avg(q25 - 3.5 * (q75 - q25)) AS lower_bound,
           avg(q75 + 3.5 * (q75 - q25)) AS upper_bound
    FROM {join_at_offsets(f"generate_series(-30, {minutes_ahead}, 15)", "quartiles")} GROUP BY ALL
),
earlier AS (SELECT {keys}, judged AS bucket_time, value AS previous FROM {join_at_offsets("[-15]", "series")}),
iqr_verdicts AS (
    SELECT bucket_time, {keys}, value, q25, q75, lower_bound, upper_bound,
           if(value < lower_bound - 1e-9 OR value > upper_bound + 1e-9, 1, 0) AS is_alert,
           1 - {divide("value", "previous")} AS drop_vs_previous
    FROM series
    LEFT JOIN quartiles USING ({keys}, bucket_time)
    LEFT JOIN bounds USING ({keys}, bucket_time)
    LEFT JOIN earlier USING ({keys}, bucket_time)
)"""


_DAY_AGO_VERDICTS = f"""
day_ago_verdicts AS (
    SELECT s.bucket_time, s.metric, s.value, d.value AS day_ago_value,
           {deviation("s.value", "d.value")} AS deviation,
           if(deviation > 0.1 + 1e-9, 1, 0) AS is_alert
    FROM series s LEFT JOIN series d
    ON d.metric = s.metric AND d.bucket_time = s.bucket_time - INTERVAL 1 DAY AND d.has_events
)"""

_ROLLUP = f"{EVENTS}, {series_cte('app_events', grid('app_events'))}"
_RECENT_ROLLUP = f"{EVENTS}, {series_cte('app_events', _SINCE_YESTERDAY)}"

DAY_AGO_VERDICTS = f"WITH {_ROLLUP}, {_DAY_AGO_VERDICTS} FROM day_ago_verdicts"

LATEST_DAY_AGO_VERDICT = f"""
WITH {_RECENT_ROLLUP}, {_DAY_AGO_VERDICTS}
SELECT metric, bucket_time, value::BIGINT AS value, day_ago_value::BIGINT AS day_ago_value,
       deviation, is_alert
FROM day_ago_verdicts WHERE bucket_time = {LAST_CLOSED} AND metric = 'users_feed'"""

IQR_BANDS = f"""
WITH {_ROLLUP}, {iqr_verdicts_cte(minutes_ahead=15)}
SELECT * EXCLUDE (is_alert, drop_vs_previous) FROM iqr_verdicts"""

IQR_VERDICTS = f"WITH {_ROLLUP}, {iqr_verdicts_cte()} SELECT * EXCLUDE (q25, q75) FROM iqr_verdicts"

LATEST_IQR_VERDICTS = f"""
WITH {_RECENT_ROLLUP}, {iqr_verdicts_cte()}
SELECT metric, * EXCLUDE (metric, q25, q75) FROM iqr_verdicts WHERE bucket_time = {LAST_CLOSED}"""

_CITY_GRID = f"""(
    SELECT bucket_time,
           unnest((SELECT list(DISTINCT city) FROM feed_events WHERE city IS NOT NULL)) AS city
    FROM {grid("feed_events")}
)"""

CITY_IQR_ALERTS = f"""
WITH {EVENTS}, {series_cte("feed_events", _CITY_GRID, FEED_COUNTS, "city,")},
{iqr_verdicts_cte("city, metric")}
SELECT city, metric, bucket_time, value::BIGINT AS value, lower_bound, upper_bound,
       if(value > upper_bound, 'high', 'low') AS direction
FROM iqr_verdicts WHERE is_alert = 1"""


def _window_events(events: str, judged: str) -> str:
    """Join each ``judged`` bucket ``t`` to the events in its current and baseline windows, labeled by ``days_ago``."""
    return f"""(
        SELECT t, days_ago, t - days_ago * INTERVAL 1 DAY + minutes * INTERVAL 1 MINUTE AS bucket_time
        FROM (
            SELECT bucket_time AS t, unnest([0, 1, 1, 1, 7, 7, 7]) AS days_ago,
                   unnest([0, -15, 0, 15, -15, 0, 15]) AS minutes
            FROM {judged}
        )
    ) JOIN {events} USING (bucket_time)"""


_DIFFS = f"""
    {deviation("day_0_value", "day_1_value")} AS day_1_diff,
    {deviation("day_0_value", "day_7_value")} AS day_7_diff"""


def is_anomalous(threshold: str) -> str:
    return f"""(
        day_1_diff >= {threshold} AND day_7_diff >= {threshold}
        AND (day_0_value < day_1_value AND day_0_value < day_7_value
             OR day_0_value > day_1_value AND day_0_value > day_7_value)
    )"""


def seasonal_values_cte(
    monitored_series: str, judged: str, visible: str = "true"
) -> str:
    """Build the ``seasonal`` CTE: values and baseline deviations of the monitored series per ``judged`` bucket."""
    events = f"(FROM {explode_slices('app_events')} SEMI JOIN watched USING (slice, group_level))"
    return f"""
{CATALOG}, watched AS ({monitored_series}), judged AS (FROM {judged}),
window_values AS (
    SELECT t AS bucket_time, days_ago, {_SERIES_KEYS},
           {METRIC_VALUE} / if(is_count AND days_ago > 0, 3, 1) AS value
    FROM (
        SELECT t, days_ago, slice, group_level, log_name, {COUNTS}
        FROM {_window_events(events, "judged")} WHERE {visible} GROUP BY ALL
    ) JOIN catalog ON of_log = log_name
),
seasonal AS (
    SELECT *, {_DIFFS}
    FROM (
        SELECT bucket_time, {_SERIES_KEYS},
               coalesce(max(value) FILTER (days_ago = 0), if(is_count, 0, NULL)) AS day_0_value,
               max(value) FILTER (days_ago = 1) AS day_1_value,
               max(value) FILTER (days_ago = 7) AS day_7_value
        FROM (SELECT *, unnest((SELECT list(bucket_time) FROM judged)) AS bucket_time FROM watched)
        JOIN catalog USING (metric)
        LEFT JOIN window_values USING (bucket_time, {_SERIES_KEYS})
        GROUP BY bucket_time, {_SERIES_KEYS}, is_count
    )
)"""


_ALL_MONITORED = """
    SELECT *, unnest((SELECT list(metric) FROM catalog)) AS metric
    FROM (VALUES ('total', 'total'), ('os', 'iOS'), ('os', 'Android')) AS l(slice, group_level)"""

_STANDARD_SERIES = f"""
    FROM ({_ALL_MONITORED})
    WHERE metric IN ('users_feed', 'likes', 'views', 'ctr')
       OR metric IN ('users_msg', 'messages', 'mpu') AND slice = 'total'"""


def monitor_log(judged: str, heeds_log: bool = False, visible: str = "true") -> str:
    """Build the alert log query for the standard monitors over the ``judged`` buckets."""
    return f"""
WITH RECURSIVE {EVENTS}, {LOGGED}, {seasonal_values_cte(_STANDARD_SERIES, judged, visible)},
candidates AS MATERIALIZED (
    FROM seasonal s
    WHERE {is_anomalous("0.5")} AND NOT EXISTS (
        FROM logged l
        WHERE {heeds_log} AND l.is_alert = 1 AND l.slice = s.slice AND l.metric = s.metric
          AND l.group_level = s.group_level AND l.bucket_time < s.bucket_time
          AND l.bucket_time > s.bucket_time - INTERVAL 3 HOUR
    )
),
{fired_alerts_cte(_SERIES_KEYS, "INTERVAL 3 HOUR")}
SELECT bucket_time, coalesce(COLUMNS('^day_'), 0), {_SERIES_KEYS}, if(fired_at IS NULL, 0, 1) AS is_alert
FROM seasonal LEFT JOIN (SELECT *, fired_at AS bucket_time FROM chain) USING (bucket_time, {_SERIES_KEYS})"""


_MONITORED_GRID = grid("app_events", first_slot=4)
_MONITORED_FEED_GRID = grid("feed_events", first_slot=4)

REBUILT_ALERT_LOG = monitor_log(_MONITORED_GRID)

LATEST_EVALUATIONS = monitor_log(
    f"""(
        SELECT {bucket("max(event_time)")} - INTERVAL 15 MINUTE AS bucket_time FROM log_rows
        WHERE log_name = 'feed' AND event_time >= {TODAY} - 1 AND event_time < {AS_OF}
    ) WHERE hour(bucket_time) >= 1""",
    heeds_log=True,
)

MISSED_EVALUATIONS = monitor_log(
    f"""{grid(f"(SELECT {TODAY} AS event_date)", first_slot=4)}
    WHERE bucket_time <= {LAST_CLOSED} AND bucket_time > ALL (SELECT bucket_time FROM logged)""",
    heeds_log=True,
)

SEASONAL_EVALUATIONS = f"""
WITH {EVENTS}, {seasonal_values_cte(_ALL_MONITORED, _MONITORED_GRID)}
SELECT *, if({is_anomalous("0.3::DOUBLE - 1e-9")}, 1, 0) AS is_alert FROM seasonal"""

SEASONAL_BASELINES = (
    f"SELECT * EXCLUDE (day_1_diff, day_7_diff, is_alert) FROM ({SEASONAL_EVALUATIONS})"
)

_CITY_SERIES = """
    SELECT 'city' AS slice, city AS group_level,
           unnest(['users_feed', 'likes', 'views', 'ctr']) AS metric
    FROM (SELECT DISTINCT city FROM feed_events WHERE city IS NOT NULL)"""

CITY_SEASONAL_ALERTS = f"""
WITH {EVENTS}, {seasonal_values_cte(_CITY_SERIES, _MONITORED_FEED_GRID)}
SELECT group_level AS city, metric, bucket_time, COLUMNS('^day_') FROM seasonal
WHERE {is_anomalous("0.5")}"""

CONTENT_METRIC_ALERTS = f"""
WITH {EVENTS},
windows AS (
    SELECT t, days_ago, slice, group_level, {CONTENT_METRICS}
    FROM {_window_events(explode_slices("feed_events"), _MONITORED_FEED_GRID)}
    WHERE slice = 'total' OR slice = 'os' AND os IN ('iOS', 'Android') GROUP BY 1, 2, 3, 4
),
compared AS (
    SELECT t AS bucket_time, {_SERIES_KEYS}, metric IN ('posts_viewed', 'likers') AS is_count,
           coalesce(max(value) FILTER (days_ago = 0), if(is_count, 0, NULL)) AS day_0_value,
           max(value) FILTER (days_ago = 1) / if(is_count, 3, 1) AS day_1_value,
           max(value) FILTER (days_ago = 7) / if(is_count, 3, 1) AS day_7_value
    FROM windows {UNPIVOT_CONTENT_METRICS} GROUP BY 1, 2, 3, 4
)
FROM (SELECT * EXCLUDE is_count, {_DIFFS} FROM compared) WHERE {is_anomalous("0.5 - 1e-9")}"""

_PLATFORM_EVENTS = """(
    SELECT 'total' AS slice, 'total' AS group_level, * FROM app_events
    UNION ALL SELECT 'platform', 'mobile', * FROM app_events WHERE os IN ('iOS', 'Android')
    UNION ALL SELECT 'platform', 'web', * FROM app_events WHERE os = 'Web'
)"""


def _custom_monitor_log_sql(
    judged: str,
    windows_sql: str,
    metrics: str,
    counts: str,
    slice_name: str,
    levels: str,
) -> str:
    """Build the alert log query for ``metrics`` over the total and two slice levels.

    Only metrics in ``counts`` have missing current values filled with 0 and baselines divided by 3.
    """
    return f"""
WITH RECURSIVE {EVENTS},
judged AS (FROM {judged}),
windows AS ({windows_sql}),
expected AS (
    SELECT *, unnest([{metrics}]) AS metric
    FROM (
        SELECT bucket_time AS t, unnest(['total', '{slice_name}', '{slice_name}']) AS slice,
               unnest(['total', {levels}]) AS group_level
        FROM judged
    )
),
compared AS (
    SELECT t AS bucket_time, {_SERIES_KEYS}, list_contains([{counts}], metric) AS is_count,
           coalesce(max(value) FILTER (days_ago = 0), if(is_count, 0, NULL)) AS day_0_value,
           max(value) FILTER (days_ago = 1) / if(is_count, 3, 1) AS day_1_value,
           max(value) FILTER (days_ago = 7) / if(is_count, 3, 1) AS day_7_value
    FROM expected LEFT JOIN windows USING (t, {_SERIES_KEYS}) GROUP BY 1, 2, 3, 4
),
candidates AS MATERIALIZED (FROM (SELECT *, {_DIFFS} FROM compared) WHERE {is_anomalous("0.5 - 1e-9")}),
{fired_alerts_cte(_SERIES_KEYS, "INTERVAL 3 HOUR")}
SELECT bucket_time, {_SERIES_KEYS}, coalesce(COLUMNS('^day_'), 0), if(fired_at IS NULL, 0, 1) AS is_alert
FROM compared LEFT JOIN (SELECT *, fired_at AS bucket_time FROM chain) USING (bucket_time, {_SERIES_KEYS})"""


def formula_monitor_log_sql(judged: str, visible: str = "true") -> str:
    """Build the alert log query for the ``likers``, ``views_per_post`` and ``receivers`` metrics."""
    windows_sql = f"""
    FROM (
        SELECT t, days_ago, slice, group_level, log_name, {CONTENT_METRICS},
               count(DISTINCT receiver_id)::DOUBLE AS receivers
        FROM {_window_events(_PLATFORM_EVENTS, "judged")} WHERE {visible} GROUP BY 1, 2, 3, 4, 5
    ) UNPIVOT (value FOR metric IN (likers, views_per_post, receivers))
    WHERE (metric = 'receivers') = (log_name = 'messages')"""
    counts = "'likers', 'receivers'"
    return _custom_monitor_log_sql(
        judged,
        windows_sql,
        f"{counts}, 'views_per_post'",
        counts,
        "platform",
        "'mobile', 'web'",
    )


FORMULA_MONITOR_LOG = f"SELECT *, if(is_alert = 1, 'on-call', NULL) AS recipient FROM ({formula_monitor_log_sql(_MONITORED_GRID)})"


def delay_monitor_log_sql(judged: str, visible: str = "true") -> str:
    """Build the alert log query for the p50 and p95 ingestion delay of both event logs."""
    windows_sql = f"""
    SELECT t, days_ago, slice, group_level, prefix || unnest(['_delay_p50', '_delay_p95']) AS metric,
           unnest(quantiles) AS value
    FROM (
        SELECT t, days_ago, slice, group_level, if(log_name = 'feed', 'feed', 'msg') AS prefix,
               quantile_cont(greatest(0, epoch(loaded_at - event_time)), [0.5, 0.95]) AS quantiles
        FROM {_window_events(explode_slices("app_events"), "judged")} WHERE slice <> 'city' AND {visible} GROUP BY ALL
    )"""
    metrics = "'feed_delay_p50', 'feed_delay_p95', 'msg_delay_p50', 'msg_delay_p95'"
    return _custom_monitor_log_sql(
        judged,
        windows_sql,
        metrics,
        counts="",
        slice_name="os",
        levels="'iOS', 'Android'",
    )


LOADING_DELAY_LOG = delay_monitor_log_sql(_MONITORED_GRID)

_TOTAL_STANDARD_SERIES = f"FROM ({_STANDARD_SERIES}) WHERE slice = 'total'"
_LOCAL_GRID = f"(SELECT bucket_time - INTERVAL 3 HOUR AS bucket_time FROM {grid('local_days', first_slot=4)})"

BUSINESS_DAYS = f"""
WITH RECURSIVE {EVENTS},
local_days AS (
    SELECT (event_time + INTERVAL 3 HOUR)::DATE AS event_date, {COUNTS} FROM app_events GROUP BY 1
),
{seasonal_values_cte(_TOTAL_STANDARD_SERIES, _LOCAL_GRID)},
candidates AS MATERIALIZED (FROM seasonal WHERE {is_anomalous("0.5 - 1e-9")}),
{fired_alerts_cte("metric", "INTERVAL 3 HOUR")}
SELECT event_date AS business_date, metric, {METRIC_VALUE} AS value, count(fired_at) AS alerts,
       min(fired_at) AS first_alert
FROM (SELECT *, unnest((SELECT list(metric) FROM watched)) AS metric FROM local_days)
LEFT JOIN (SELECT *, (fired_at + INTERVAL 3 HOUR)::DATE AS event_date FROM chain) USING (event_date, metric)
GROUP BY ALL"""

CONFIGURED_EVALUATIONS = f"""
WITH {EVENTS},
listed AS (
    SELECT DISTINCT monitor_id, slice, listed_as, metric, coalesce(threshold, 0.3) AS threshold,
           if(slice = 'total', 'total', listed_as) AS group_level
    FROM (
        SELECT *, unnest(metrics) AS metric
        FROM (SELECT *, unnest(group_levels) AS listed_as FROM monitor_specs)
    )
    WHERE listed_as IS NOT NULL AND slice IN ('total', 'os', 'city')
),
{seasonal_values_cte(f"SELECT DISTINCT {_SERIES_KEYS} FROM listed", _MONITORED_GRID)}
SELECT monitor_id, listed_as AS group_level, metric, bucket_time, COLUMNS('_value$'),
       if({is_anomalous("threshold - 1e-9")}, 1, 0) AS is_alert
FROM listed JOIN seasonal USING ({_SERIES_KEYS})"""

_TOTAL_SERIES = (
    f"SELECT 'total' AS slice, 'total' AS group_level, unnest({FEED_COUNTS}) AS metric"
)

DETECTOR_AGREEMENT = f"""
WITH {EVENTS}, {series_cte("feed_events", grid("feed_events"), FEED_COUNTS)},
{_DAY_AGO_VERDICTS}, {iqr_verdicts_cte()}, {seasonal_values_cte(_TOTAL_SERIES, _MONITORED_FEED_GRID)}
SELECT metric, d.is_alert = 1 AS by_day_ago, i.is_alert = 1 AS by_iqr,
       coalesce({is_anomalous("0.5")}, false) AS by_seasonal, count(*) AS n_buckets
FROM day_ago_verdicts d JOIN iqr_verdicts i USING (bucket_time, metric)
LEFT JOIN seasonal USING (bucket_time, metric) GROUP BY ALL"""

BASELINE_WEIGHTS = f"""
WITH {EVENTS},
kept AS (
    SELECT city, count(*) FILTER (days_ago = 0) AS y, count(*) FILTER (days_ago = 1) AS a,
           count(*) FILTER (days_ago = 7) AS b,
           NOT (6 * y <= a AND 6 * y <= b OR 3 * y >= 2 * a AND 3 * y >= 2 * b) AS calm
    FROM {_window_events("feed_events", grid("feed_events"))}
    WHERE action = 'view' AND city IS NOT NULL GROUP BY city, t HAVING a > 0 AND b > 0
),
scatter AS (
    SELECT city, avg(y) AS mean_y, avg(a) AS mean_a, avg(b) AS mean_b,
           count(*) * sum(a * a) - sum(a) * sum(a) AS aa,
           count(*) * sum(a * b) - sum(a) * sum(b) AS ab,
           count(*) * sum(b * b) - sum(b) * sum(b) AS bb,
           count(*) * sum(a * y) - sum(a) * sum(y) AS ya,
           count(*) * sum(b * y) - sum(b) * sum(y) AS yb
    FROM kept WHERE calm GROUP BY city
),
models AS (
    SELECT city, 3 * {divide("bb * ya - ab * yb", "aa * bb - ab * ab")} AS weight_1,
           3 * {divide("aa * yb - ab * ya", "aa * bb - ab * ab")} AS weight_7,
           mean_y - weight_1 * mean_a / 3 - weight_7 * mean_b / 3 AS intercept
    FROM scatter
)
SELECT city, n_fit, n_scored, {snap_to_zero("COLUMNS('intercept|weight|mse')")}
FROM (
    SELECT city, count(*) FILTER (calm) AS n_fit, count(*) AS n_scored, intercept, weight_1, weight_7,
           avg((y - intercept - weight_1 * a / 3 - weight_7 * b / 3) ** 2) AS mse
    FROM kept LEFT JOIN models USING (city) GROUP BY ALL
)"""

SCHEDULED_RUNS = f"""
WITH {EVENTS},
feed_rows AS (FROM log_rows WHERE log_name = 'feed'),
runs AS (
    SELECT bucket_time + INTERVAL 7 MINUTE AS run_time,
           bucket_time::DATE - unnest([0, 1]) AS seen_date
    FROM {grid("feed_rows")}
),
seen AS (
    SELECT run_time, max(event_time) AS newest_event_time
    FROM runs LEFT JOIN feed_rows
    ON event_date = seen_date AND event_time < run_time AND loaded_at < run_time
    GROUP BY ALL
)
SELECT *, {bucket("newest_event_time")} - INTERVAL 15 MINUTE AS bucket_time,
       date_diff('minute', bucket_time, run_time) AS lag_minutes
FROM seen"""
