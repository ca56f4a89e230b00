WITH starts AS (
    SELECT user_id, min(first_login) AS first_login FROM logins GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM logins
), days AS (
    SELECT user_id, activity_date, coalesce(sum(session_count), 0)::BIGINT AS sessions,
        max(activity_date) FILTER (event_flag = 1) AS event_day
    FROM starts
    JOIN calendar ON activity_date >= starts.first_login
    LEFT JOIN (SELECT DISTINCT * FROM logins) USING (user_id, activity_date)
    GROUP BY user_id, activity_date
)
SELECT user_id, activity_date, sessions,
    (sum(sessions) OVER (in_time ROWS 6 PRECEDING))::BIGINT AS sessions_7d,
    (sum(sessions) OVER in_time)::BIGINT AS cum_sessions,
    (activity_date - max(event_day) OVER (in_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INTEGER
        AS days_since_event
FROM days
WINDOW in_time AS (PARTITION BY user_id ORDER BY activity_date)
