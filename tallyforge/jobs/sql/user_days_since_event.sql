WITH days AS (
    SELECT user_id, activity_date, count(*) FILTER (event_flag = 1) > 0 AS had_event FROM logins GROUP BY ALL
)
SELECT *, (activity_date - max(activity_date) FILTER (had_event) OVER earlier)::INTEGER AS days_since_event
FROM days
WINDOW earlier AS (PARTITION BY user_id ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
