WITH dated AS (
    SELECT *, max(activity_date) OVER (PARTITION BY user_id) AS last_activity_date FROM logins
), users AS (
    SELECT user_id, last_activity_date,
        max(activity_date) FILTER (event_flag = 1 AND activity_date < last_activity_date) AS previous_event_date
    FROM dated GROUP BY ALL
)
SELECT *, (last_activity_date - previous_event_date)::INTEGER AS days_since_event
FROM users
