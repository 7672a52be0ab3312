"""DuckDB SQL for metrics by time and slice, and for exact active user counts."""

from tallyglass.plans.common_sql import (
    CATALOG,
    COUNTS,
    EVENTS,
    IS_MONITORED_LEVEL,
    explode_slices,
    catalog_values,
    divide,
    grid,
    rounded,
)

_MONITORED_EVENTS = f"{explode_slices('app_events')} WHERE {IS_MONITORED_LEVEL}"

CONTENT_METRICS = f"""
    count(DISTINCT post_id) FILTER (action = 'view')::DOUBLE AS posts_viewed,
    {divide("count(*) FILTER (action = 'view')", "posts_viewed")} AS views_per_post,
    count(DISTINCT user_id) FILTER (action = 'like')::DOUBLE AS likers,
    {divide("likers", "count(DISTINCT user_id)")} AS liker_share"""

UNPIVOT_CONTENT_METRICS = "UNPIVOT INCLUDE NULLS (value FOR metric IN (posts_viewed, views_per_post, likers, liker_share))"

CATALOG_BY_DATE = (
    f"WITH {EVENTS}, {CATALOG} FROM {catalog_values('app_events', 'event_date')}"
)

CATALOG_BY_LEVEL = f"""
WITH {EVENTS}, {CATALOG} FROM {catalog_values(_MONITORED_EVENTS, "bucket_time, slice, group_level")}"""

CONTENT_METRICS_BY_LEVEL = f"""
WITH {EVENTS},
sliced AS (
    FROM {explode_slices("feed_events")} WHERE slice <> 'os'
    UNION ALL SELECT 'day_part', if(hour(event_time) < 6, 'night', 'day'), * FROM feed_events
)
FROM (SELECT event_date, slice, group_level, {CONTENT_METRICS} FROM sliced GROUP BY 1, 2, 3)
{UNPIVOT_CONTENT_METRICS}"""

ACTIVITY_ROLLUP = f"""
WITH {EVENTS}
SELECT bucket_time, bucket_time::DATE AS event_date, strftime(bucket_time, '%H:%M') AS hour_min,
       * EXCLUDE bucket_time, {rounded(divide("likes * 100", "views"))} AS ctr_pct
FROM (
    SELECT bucket_time, {COUNTS}
    FROM {grid("app_events")} LEFT JOIN app_events USING (bucket_time) GROUP BY ALL
)"""

USER_ACTIVITY = f"""
WITH {EVENTS}
SELECT bucket_time, user_id, count(*) FILTER (log_name = 'feed') AS feed_rows,
       count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views,
       count(*) FILTER (log_name = 'messages') AS messages
FROM app_events GROUP BY ALL"""

AUDIENCE_SPLIT = f"""
WITH {EVENTS}
SELECT event_date, slice, group_level, users_any - users_msg AS feed_only,
       users_any - users_feed AS msg_only, users_feed + users_msg - users_any AS dau_both
FROM (
    SELECT event_date, slice, group_level, {COUNTS}, count(DISTINCT user_id) AS users_any
    FROM {_MONITORED_EVENTS} GROUP BY ALL
)"""

WEEKLY_AUDIENCE = f"""
WITH {EVENTS}
SELECT last_date AS event_date, users_feed AS wau_feed, users_msg AS wau_msg,
       users_feed + users_msg - users_any AS wau_both, users_any AS wau_any
FROM (
    SELECT last_date, {COUNTS}, count(DISTINCT user_id) AS users_any
    FROM (SELECT DISTINCT event_date AS last_date FROM app_events)
    JOIN app_events ON event_date BETWEEN last_date - 6 AND last_date GROUP BY ALL
)"""

EXACT_ACTIVE_USERS = f"""
WITH {EVENTS}
SELECT grain, date_trunc(grain, event_time), slice, group_level, count(*), count(DISTINCT user_id)
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {explode_slices("feed_events")})
WHERE slice <> 'os' OR os IN ('iOS', 'Android') GROUP BY ALL"""

EXACT_ROLLING_AUDIENCES = f"""
WITH {EVENTS}
SELECT last_date, days, users_feed, users_msg, users_any
FROM (
    SELECT last_date, days, {COUNTS}, count(DISTINCT user_id) AS users_any
    FROM (SELECT DISTINCT event_date AS last_date, unnest([7, 28]) AS days FROM app_events)
    JOIN app_events ON event_date BETWEEN last_date - days + 1 AND last_date GROUP BY ALL
)"""
