"""Alert drill-downs and alert log analyses in DuckDB SQL."""

from tallyglass.plans.common_sql import (
    AS_OF,
    CATALOG,
    EVENTS,
    LAST_CLOSED,
    LOGGED,
    TODAY,
    bucket,
    explode_slices,
    catalog_values,
    fired_alerts_cte,
)
from tallyglass.plans.detectors_sql import is_anomalous
from tallyglass.plans.metrics_sql import CATALOG_BY_LEVEL

_SERIES_KEYS = "slice, group_level, metric"
_ALERTS = f"alerts AS (SELECT DISTINCT bucket_time AS t, {_SERIES_KEYS} FROM logged WHERE is_alert = 1)"

# DuckDB evaluates isnan() from Parquet statistics, which exclude NaN, so match on the string representation instead.
_HAS_NO_NAN = "concat(day_0_value, day_1_value, day_7_value, day_1_diff, day_7_diff) NOT LIKE '%nan%'"

INTRADAY_OVERLAY = f"""
SELECT ({TODAY} - bucket_time::DATE)::INTEGER AS days_ago, bucket_time::DATE AS event_date,
       strftime(bucket_time, '%H:%M') AS hour_min, {_SERIES_KEYS}, value
FROM ({CATALOG_BY_LEVEL})
WHERE days_ago IN (0, 1, 7) AND hour(bucket_time) >= 1 AND bucket_time <= {LAST_CLOSED}"""

ALERT_CHARTS = f"""
WITH {EVENTS}, {CATALOG}, {LOGGED}, {_ALERTS}
SELECT t AS alert_time, a.slice, a.group_level, a.metric, bucket_time,
       (t::DATE - bucket_time::DATE)::INTEGER AS days_ago, value
FROM alerts a
JOIN {catalog_values(explode_slices("feed_events"), "bucket_time, slice, group_level")} v
ON v.slice = a.slice AND v.metric = a.metric AND (a.slice = 'total' OR v.group_level = a.group_level)
WHERE days_ago IN (0, 1, 7) AND hour(bucket_time) >= 1 AND bucket_time <= t"""

TOP_MOVING_CITIES = f"""
WITH {EVENTS}, {LOGGED}, {_ALERTS},
concerned AS (
    SELECT t, {_SERIES_KEYS}, city, event_time >= t AS is_current
    FROM (
        SELECT *, unnest([t, t - INTERVAL '1 day 15 minutes']) AS since,
               since + unnest([15, 45]) * INTERVAL 1 MINUTE AS until
        FROM alerts
    )
    JOIN app_events ON event_time >= since AND event_time < until
    WHERE city IS NOT NULL AND (slice = 'total' OR slice = 'os' AND os = group_level)
      AND (metric = 'likes' AND action = 'like' OR metric = 'views' AND action = 'view'
           OR metric = 'messages' AND log_name = 'messages')
),
counted AS (
    SELECT t, {_SERIES_KEYS}, city, count(*) FILTER (is_current) AS day_0_count,
           count(*) FILTER (NOT is_current) AS day_1_count
    FROM concerned GROUP BY ALL
)
SELECT t AS bucket_time, {_SERIES_KEYS},
       row_number() OVER (
           PARTITION BY t, {_SERIES_KEYS} ORDER BY abs(3 * day_0_count - day_1_count) DESC, city
       )::INTEGER AS place,
       city, day_0_count, day_1_count, (3 * day_0_count - day_1_count) / 3 AS gap
FROM counted QUALIFY place <= 5"""

REPLAYED_COOLDOWN = f"""
WITH RECURSIVE {LOGGED},
candidates AS MATERIALIZED (
    SELECT DISTINCT {_SERIES_KEYS}, bucket_time FROM logged
    WHERE {is_anomalous("0.3::DOUBLE")} AND {_HAS_NO_NAN}
),
{fired_alerts_cte(_SERIES_KEYS, "INTERVAL 3 HOUR")}
SELECT {_SERIES_KEYS}, bucket_time, max(fired_at) = bucket_time AS fired,
       nullif(max(fired_at), bucket_time) AS suppressed_by
FROM candidates JOIN chain USING ({_SERIES_KEYS}) WHERE fired_at <= bucket_time
GROUP BY {_SERIES_KEYS}, bucket_time"""

_SETTING_KEYS = f"{_SERIES_KEYS}, threshold_pct, cooldown_hours"

SETTINGS_SWEEP = f"""
WITH RECURSIVE {LOGGED},
swept AS (
    SELECT *, unnest([1, 3, 6, 24]) AS cooldown_hours
    FROM (SELECT *, unnest([10, 20, 30, 40, 50, 60, 70]) AS threshold_pct FROM logged)
),
candidates AS MATERIALIZED (
    SELECT DISTINCT {_SETTING_KEYS}, bucket_time FROM swept
    WHERE {is_anomalous("threshold_pct / 100")} AND {_HAS_NO_NAN}
),
{fired_alerts_cte(_SETTING_KEYS, "cooldown_hours * INTERVAL 1 HOUR")}
SELECT {_SETTING_KEYS}, coalesce(n_candidates, 0) AS candidates, coalesce(n_fired, 0) AS fired
FROM (SELECT DISTINCT {_SETTING_KEYS} FROM swept)
NATURAL LEFT JOIN (SELECT {_SETTING_KEYS}, count(*) AS n_candidates FROM candidates GROUP BY ALL)
NATURAL LEFT JOIN (SELECT {_SETTING_KEYS}, count(*) AS n_fired FROM chain GROUP BY ALL)"""

SERIES_HEALTH = f"""
WITH {LOGGED},
summary AS (
    SELECT {_SERIES_KEYS}, count(*) AS n_rows, list(DISTINCT bucket_time) AS times,
           min(bucket_time) AS first_bucket, max(bucket_time) AS last_bucket,
           count(DISTINCT bucket_time) FILTER (is_alert = 1) AS fired,
           max(bucket_time) FILTER (is_alert = 1) AS last_fired
    FROM logged WHERE bucket_time < {AS_OF} GROUP BY ALL
)
SELECT {_SERIES_KEYS}, len(times) AS evaluations, n_rows - len(times) AS repeated_rows,
       first_bucket, last_bucket,
       len(list_filter(
           generate_series({bucket("first_bucket")}, last_bucket, INTERVAL 15 MINUTE),
           lambda mark: mark >= first_bucket AND hour(mark) >= 1 AND NOT list_contains(times, mark)
       )) AS missed_runs,
       fired, last_fired, coalesce(last_fired > {AS_OF} - INTERVAL 3 HOUR, false) AS cooling
FROM summary"""

ALERT_ROUTING = """
SELECT DISTINCT bucket_time, slice, group_level, metric, url AS chart_url, m.owner AS metric_owner,
       s.owner AS slice_owner, concat_ws(' ', m.owner, s.owner) AS mentions
FROM alerts_log LEFT JOIN chart_links USING (slice, metric)
LEFT JOIN alert_owners m ON m.kind = 'metric' AND m.name = metric
LEFT JOIN alert_owners s ON s.kind = 'slice' AND s.name = slice
WHERE is_alert = 1"""

INCIDENTS = f"""
WITH {LOGGED},
evaluations AS (
    SELECT slice, group_level, metric, bucket_time, max(is_alert = 1) AS fired,
           max(least(day_1_diff, day_7_diff)) FILTER ({is_anomalous("0.5")} AND {_HAS_NO_NAN}) AS peak
    FROM logged GROUP BY ALL
)
SELECT a.slice, a.group_level, a.metric, min(a.bucket_time) AS started_at, max(a.bucket_time) AS last_abnormal_at,
       n.bucket_time AS recovered_at, count(*) AS n_evaluations, count(*) FILTER (a.fired) AS n_notified,
       max(a.peak) AS peak_diff
FROM (FROM evaluations WHERE peak IS NOT NULL) a ASOF LEFT JOIN (FROM evaluations WHERE peak IS NULL) n
ON a.slice = n.slice AND a.group_level = n.group_level AND a.metric = n.metric AND a.bucket_time < n.bucket_time
GROUP BY ALL"""
