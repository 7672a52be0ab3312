"""Expected results of the loading jobs, computed over the full dataset in DuckDB SQL."""

from tallyglass.plans.common_sql import (
    CATALOG,
    COUNTS,
    EVENTS,
    ON_TIME,
    catalog_values,
    divide,
    rounded,
)
from tallyglass.plans.experiments_sql import REGISTERED_EXPERIMENT_CTES, welch_test_sql

LOG_AUDIT = f"""
WITH {EVENTS}
SELECT log_name, event_date, count(*) AS n_rows, count(*) - count(user_id) AS null_user_rows,
       count(*) FILTER (log_name = 'feed' AND action IN ('like', 'view') IS NOT TRUE)
           AS other_action_rows,
       count(*) FILTER (log_name = 'feed' AND exp_group IN (0, 1, 2, 3) IS NOT TRUE)
           AS ungrouped_rows,
       count(*) FILTER (os IN ('iOS', 'Android') IS NOT TRUE) AS unlisted_os_rows,
       count(*) FILTER (NOT {ON_TIME}) AS late_rows,
       count(*) FILTER (loaded_at < event_time) AS early_rows,
       count(*) - count(
           DISTINCT (event_time, user_id, action, exp_group, os, city, post_id, receiver_id)
       ) AS repeated_rows
FROM log_rows GROUP BY ALL"""

PARSED_EXPORT = r"""
WITH texts AS (
    SELECT line_id, line, string_split(line, chr(9)) AS f,
           list_transform(f, lambda field: nullif(field, '\N')) AS v
    FROM feed_export
),
typed AS (
    SELECT *, try_strptime(v[1], '%Y-%m-%d %H:%M:%S') AS t,
           if(regexp_full_match(v[2], '-?[0-9]+'), try_cast(v[2] AS BIGINT), NULL) AS u,
           if(regexp_full_match(v[4], '-?[0-9]+'), try_cast(v[4] AS INTEGER), NULL) AS g
    FROM texts
),
judged AS (
    SELECT *, CASE
        WHEN coalesce(line, '') = '' THEN 'blank'
        WHEN f[1] = 'time' THEN 'header'
        WHEN len(f) <> 5 THEN 'bad_field_count'
        WHEN t IS NULL OR year(t) < 1 OR strftime(t, '%Y-%m-%d %H:%M:%S') <> f[1] THEN 'bad_time'
        WHEN v[2] IS NOT NULL AND u IS NULL THEN 'bad_user_id'
        WHEN v[4] IS NOT NULL AND g IS NULL THEN 'bad_exp_group'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT line_id, status, t AS event_time, u AS user_id, v[3] AS action, g AS exp_group, v[5] AS os
FROM judged WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, status FROM judged WHERE status <> 'ok'"""

STORED_DATES = f"""
WITH {EVENTS}
SELECT log_name, event_date, count(*) AS n_rows, count(DISTINCT user_id) AS users,
       count(DISTINCT date_trunc('week', loaded_at)) AS n_loads, max(loaded_at) AS last_loaded_at
FROM log_rows GROUP BY ALL"""

REVISED_DAILY_REPORT = f"""
WITH {EVENTS},
first_build AS (
    SELECT event_date, {COUNTS} FROM feed_events WHERE loaded_at < DATE '2024-01-28' GROUP BY ALL
),
whole AS (SELECT event_date, {COUNTS} FROM feed_events GROUP BY ALL)
SELECT w.event_date, w.users_feed AS dau, w.likes, w.views,
       {rounded(divide("w.likes * 100", "w.views"))} AS ctr_pct,
       CASE WHEN f.event_date IS NULL THEN 'inserted'
            WHEN (f.users_feed, f.likes, f.views) = (w.users_feed, w.likes, w.views)
            THEN 'unchanged' ELSE 'updated' END AS outcome
FROM whole w LEFT JOIN first_build f ON f.event_date = w.event_date"""

EXPERIMENT_UNITS = f"""
WITH {REGISTERED_EXPERIMENT_CTES}
SELECT experiment_id, exp_group, user_id, likes, views, ctr, last_event_time FROM units"""

LATE_CORRECTIONS = f"""
WITH {EVENTS}, {CATALOG}
SELECT bucket_time, metric, coalesce(live.value, 0)::BIGINT AS live_value,
       whole.value::BIGINT AS repaired_value
FROM {catalog_values("app_events", "bucket_time")} whole
LEFT JOIN {catalog_values(f"app_events WHERE {ON_TIME}", "bucket_time")} live
USING (bucket_time, metric)
JOIN catalog USING (metric)
WHERE is_count AND live_value <> repaired_value"""

EXPORT_BY_DATE = f"""
WITH exported AS (
    SELECT *, event_time::DATE AS event_date, 'feed' AS log_name FROM ({PARSED_EXPORT})
    WHERE user_id IS NOT NULL
),
units AS (
    SELECT event_date, exp_group = 1 AS in_a, exp_group = 2 AS in_b, {COUNTS}, {divide("likes", "views")} AS x
    FROM exported GROUP BY event_date, exp_group, user_id
)
SELECT event_date, users_feed AS dau, likes, views, {rounded(divide("likes * 100", "views"))} AS ctr_pct,
       n_control, n_treatment, t_stat, p_value
FROM (SELECT event_date, {COUNTS} FROM exported GROUP BY ALL)
JOIN {welch_test_sql("units", "event_date")} USING (event_date)"""
