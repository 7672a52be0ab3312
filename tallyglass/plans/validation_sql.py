"""DuckDB SQL queries that build training examples for the likes forecast from events."""

from tallyglass.plans.common_sql import EVENTS

FORECAST_EXAMPLES = f"""
WITH {EVENTS}
SELECT user_id, count(*) FILTER (action = 'like' AND is_first) AS likes,
       count(*) FILTER (action = 'view' AND is_first) AS views,
       count(*) FILTER (log_name = 'messages' AND is_first) AS messages,
       count(*) FILTER (action = 'like' AND NOT is_first) AS next_likes, messages > 0 AS masked
FROM (SELECT *, event_date < '2024-01-15' AS is_first FROM app_events)
WHERE event_date BETWEEN '2024-01-08' AND '2024-01-21'
GROUP BY user_id HAVING bool_or(log_name = 'feed' AND is_first)"""

VIEWED_POST_EXAMPLES = f"""
WITH {EVENTS}
SELECT user_id, count(*) FILTER (is_history AND log_name = 'messages') > 0 AS masked,
       ln(1 + count(*) FILTER (NOT is_history AND action = 'like')) AS label,
       list(post_id) FILTER (is_history AND action = 'view' AND post_id IS NOT NULL) AS posts
FROM (SELECT *, event_date < DATE '2024-01-24' AS is_history FROM app_events)
GROUP BY user_id HAVING bool_or(is_history AND log_name = 'feed')"""
