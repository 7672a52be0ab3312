"""Shared SQL fragments for the DuckDB reference queries that cross-check the built-in queries.

The reference queries follow each definition as literally as SQL allows, using range joins and
recursive CTEs where the library uses a scalable plan. They share no code or constants with the library.
"""

AS_OF = "TIMESTAMP '2024-01-30 19:07:00'"
LAST_CLOSED = "TIMESTAMP '2024-01-30 18:45:00'"
TODAY = "DATE '2024-01-30'"


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def bucket(timestamp: str) -> str:
    return f"time_bucket(INTERVAL 15 MINUTE, {timestamp})"


def divide(numerator: str, denominator: str) -> str:
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def rounded(value: str) -> str:
    return f"(round_even(({value}) * 100, 0) / 100 + 0.0)"


def snap_to_zero(value: str) -> str:
    return f"if(abs({value}) <= 1e-9, 0, {value})"


def deviation(left: str, right: str) -> str:
    return (
        f"(1 - CASE WHEN {left} <= {right} THEN {divide(left, right)} "
        f"ELSE {divide(right, left)} END)"
    )


def _select_log(table: str, log_name: str) -> str:
    return f"""
    SELECT '{log_name}' AS log_name, *, event_time::DATE AS event_date,
           {bucket("event_time")} AS bucket_time
    FROM (
        SELECT * REPLACE ({utc("event_time")} AS event_time, {utc("loaded_at")} AS loaded_at)
        FROM {table}
    )"""


EVENTS = f"""
log_rows AS ({_select_log("feed_actions", "feed")}
    UNION ALL BY NAME {_select_log("message_actions", "messages")}
),
app_events AS (FROM log_rows WHERE user_id IS NOT NULL),
feed_events AS (FROM app_events WHERE log_name = 'feed')"""

LOGGED = f"logged AS (SELECT * REPLACE ({utc('bucket_time')} AS bucket_time) FROM alerts_log)"

ON_TIME = "loaded_at < bucket_time + INTERVAL 30 MINUTE"

COUNTS = """
    count(DISTINCT user_id) FILTER (log_name = 'feed') AS users_feed,
    count(*) FILTER (action = 'like') AS likes,
    count(*) FILTER (action = 'view') AS views,
    count(DISTINCT user_id) FILTER (log_name = 'messages') AS users_msg,
    count(*) FILTER (log_name = 'messages') AS messages"""

CATALOG = """
catalog(metric, of_log, is_count) AS (VALUES
    ('users_feed', 'feed', true), ('likes', 'feed', true), ('views', 'feed', true),
    ('ctr', 'feed', false), ('lpu', 'feed', false), ('vpu', 'feed', false),
    ('users_msg', 'messages', true), ('messages', 'messages', true), ('mpu', 'messages', false)
)"""

METRIC_VALUE = f"""CASE metric
    WHEN 'users_feed' THEN users_feed WHEN 'likes' THEN likes WHEN 'views' THEN views
    WHEN 'users_msg' THEN users_msg WHEN 'messages' THEN messages
    WHEN 'ctr' THEN {divide("likes", "views")}
    WHEN 'ctr_pct' THEN {rounded(divide("likes * 100", "views"))}
    WHEN 'lpu' THEN {divide("likes", "users_feed")}
    WHEN 'vpu' THEN {divide("views", "users_feed")}
    WHEN 'mpu' THEN {divide("messages", "users_msg")} END"""

IS_MONITORED_LEVEL = (
    "(slice = 'total' OR slice = 'os' AND group_level IN ('iOS', 'Android'))"
)


def explode_slices(events: str) -> str:
    """Build a subquery with one row per event and slice (total, OS, city), skipping null levels."""
    return f"""(
        SELECT 'total' AS slice, 'total' AS group_level, * FROM {events}
        UNION ALL SELECT 'os', os, * FROM {events} WHERE os IS NOT NULL
        UNION ALL SELECT 'city', city, * FROM {events} WHERE city IS NOT NULL
    )"""


def grid(events: str, first_slot: int = 0) -> str:
    """Build a time spine of 15-minute buckets for each event date, starting each day at ``first_slot``."""
    return f"""(
        SELECT event_date + slot * INTERVAL 15 MINUTE AS bucket_time
        FROM (
            SELECT event_date, unnest(range({first_slot}, 96)) AS slot
            FROM (SELECT DISTINCT event_date FROM {events})
        )
    )"""


def local_grid(events: str) -> str:
    """Build a time spine covering each local (UTC+3) event date, with bucket times in UTC."""
    local_events = (
        f"(SELECT (event_time + INTERVAL 3 HOUR)::DATE AS event_date FROM {events})"
    )
    return f"(SELECT bucket_time - INTERVAL 3 HOUR AS bucket_time FROM {grid(local_events)})"


def catalog_values(events: str, keys: str) -> str:
    """Build a subquery that computes each catalog metric by ``keys``, for groups with events in its source log."""
    return f"""(
        SELECT {keys}, metric, {METRIC_VALUE} AS value
        FROM (SELECT {keys}, log_name, {COUNTS} FROM {events} GROUP BY ALL)
        JOIN catalog ON of_log = log_name
    )"""


def fired_alerts_cte(keys: str, cooldown: str) -> str:
    """Build the recursive ``chain`` CTE: the ``candidates`` that fire once the cooldown is applied."""
    return f"""
chain AS (
    SELECT {keys}, min(bucket_time) AS fired_at FROM candidates GROUP BY ALL
    UNION ALL
    SELECT {keys}, min(bucket_time) FROM chain JOIN candidates USING ({keys})
    WHERE bucket_time >= fired_at + {cooldown} GROUP BY ALL
)"""
