SELECT installs.user_id, app_id, installed_at, activity_date, session_count, event_flag
FROM installs LEFT JOIN logins ON logins.user_id = installs.user_id AND activity_date = installed_at::DATE
