"""Daily report queries in DuckDB SQL."""

from tallyglass.plans.common_sql import COUNTS, EVENTS, TODAY, divide, rounded

_REPORT_WEEK = f"event_date BETWEEN {TODAY} - 7 AND {TODAY} - 1"


def _report_sql(events: str, group_keys: str = "event_date") -> str:
    return f"""(
        SELECT {group_keys}, likes, views, {rounded(divide("likes * 100", "views"))} AS ctr_pct,
               users_feed AS dau_feed, users_msg AS dau_msg,
               users_feed + users_msg - users_any AS dau_both, likes + views AS actions,
               {rounded(divide("likes", "users_feed"))} AS lpu,
               {rounded(divide("views", "users_feed"))} AS vpu,
               messages, {rounded(divide("messages", "users_msg"))} AS mpu
        FROM (
            SELECT {group_keys}, {COUNTS}, count(DISTINCT user_id) AS users_any FROM {events} GROUP BY ALL
        )
    )"""


def _series(events: str) -> str:
    return f"""
series AS (
    FROM (SELECT event_date, COLUMNS(* EXCLUDE event_date)::DOUBLE FROM {_report_sql(events)})
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE event_date)))
),
compared AS (
    SELECT s.*, newest.value AS latest_value,
           CASE WHEN s.event_date < newest.event_date
                THEN {rounded("100 * " + divide("s.value - newest.value", "s.value"))}
           END AS pct_above_latest
    FROM series s JOIN series newest USING (metric)
    WHERE newest.event_date = (SELECT max(event_date) FROM series)
)"""


def _format_number_sql(expr: str) -> str:
    return f"regexp_replace(printf('%.2f', {expr}), '0$', '')"


_CELLS = f"""
dates AS (SELECT DISTINCT event_date FROM series),
earlier AS (FROM dates WHERE event_date < (SELECT max(event_date) FROM dates)),
periods AS (
    SELECT 'latest' AS period, max(event_date) AS event_date FROM dates
    UNION ALL SELECT 'previous', max(event_date) FROM earlier
    UNION ALL SELECT 'oldest', min(event_date) FROM earlier
),
cells AS (
    SELECT period, event_date, metric,
           CASE WHEN period <> 'latest' THEN {_format_number_sql("pct_above_latest")} || '%'
                WHEN metric IN ('ctr_pct', 'lpu', 'vpu', 'mpu') THEN {_format_number_sql("value")}
                ELSE value::BIGINT::VARCHAR END AS cell
    FROM compared JOIN periods USING (event_date)
)"""

FEED_SCORECARD = f"""
WITH {EVENTS}, {_series(f"feed_events WHERE {_REPORT_WEEK}")}, {_CELLS}
SELECT period, event_date,
       max(cell) FILTER (metric = 'dau_feed') AS dau, max(cell) FILTER (metric = 'likes') AS likes,
       max(cell) FILTER (metric = 'views') AS views,
       max(cell) FILTER (metric = 'ctr_pct') AS ctr_pct
FROM cells GROUP BY ALL"""

APP_SCORECARD = f"""
WITH {EVENTS}, {_series(f"app_events WHERE {_REPORT_WEEK}")}, {_CELLS}
SELECT metric, max(cell) FILTER (period = 'latest') AS latest,
       max(cell) FILTER (period = 'previous') AS previous,
       max(cell) FILTER (period = 'oldest') AS oldest
FROM unnest(['dau_feed', 'dau_msg', 'dau_both', 'actions', 'lpu', 'vpu', 'messages', 'mpu'])
     AS shown(metric)
LEFT JOIN cells USING (metric) GROUP BY ALL"""

APP_REPORT = f"WITH {EVENTS} FROM {_report_sql(f'app_events WHERE {_REPORT_WEEK}')}"

CITY_REPORT_HISTORY = (
    f"WITH {EVENTS} FROM {_report_sql('app_events', 'event_date, city')}"
)

FEED_REPORT = f"""
WITH {EVENTS}
SELECT event_date, dau_feed AS dau, likes, views, ctr_pct
FROM {_report_sql(f"feed_events WHERE {_REPORT_WEEK}")}"""

MESSENGER_REPORT = (
    f"SELECT event_date, dau_msg, messages, mpu FROM ({APP_REPORT}) WHERE messages > 0"
)

CHANGE_VS_LATEST = (
    f"WITH {EVENTS}, {_series(f'app_events WHERE event_date < {TODAY}')} FROM compared"
)

TREND_SERIES = f"""
WITH {EVENTS}, {_series("app_events")}
SELECT s.*, d.value AS day_ago_value, w.value AS week_ago_value
FROM series s
LEFT JOIN series d ON d.metric = s.metric AND d.event_date = s.event_date - 1
LEFT JOIN series w ON w.metric = s.metric AND w.event_date = s.event_date - 7"""

RETENTION = f"""
WITH {EVENTS},
counted AS (FROM app_events WHERE event_date <> DATE '1970-01-01'),
active AS (
    SELECT DISTINCT unnest([if(log_name = 'feed', 'feed', 'messenger'), 'app']) AS product, user_id, event_date
    FROM counted
),
cohorts AS (SELECT product, user_id, min(event_date) AS cohort_date FROM active GROUP BY ALL)
SELECT product, cohort_date, event_date, (event_date - cohort_date)::INTEGER AS days_since,
       count(*) AS cohort_users, count(active.user_id) AS active_users,
       active_users / cohort_users AS retention
FROM cohorts JOIN (SELECT DISTINCT event_date FROM counted) ON event_date >= cohort_date
LEFT JOIN active USING (product, user_id, event_date) GROUP BY 1, 2, 3"""
