SELECT user_id, activity_date, first_login, event_flag,
    unnest(['session_count', 'minutes_active', 'spend']) AS key,
    unnest([session_count, minutes_active, spend]) AS value
FROM logins
