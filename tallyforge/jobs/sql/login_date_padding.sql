WITH starts AS (
    SELECT user_id, min(first_login) AS first_login FROM logins GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(activity_date), max(activity_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM logins
)
SELECT user_id, activity_date, starts.first_login,
    coalesce(event_flag, 0) AS event_flag,
    coalesce(session_count, 0) AS session_count,
    CASE WHEN NOT isnan(minutes_active) THEN minutes_active ELSE 0 END AS minutes_active,
    CASE WHEN NOT isnan(spend) THEN spend ELSE 0 END AS spend,
    logins.user_id IS NULL AS is_padded
FROM starts
JOIN calendar ON activity_date >= starts.first_login
LEFT JOIN logins USING (user_id, activity_date)
