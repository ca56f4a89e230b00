WITH install_totals AS (
    SELECT user_id, count(*) AS n_installs, count(DISTINCT app_id) AS n_apps FROM installs GROUP BY user_id
), login_totals AS (
    SELECT user_id, count(DISTINCT activity_date) AS n_active_days, max(activity_date) AS last_activity_date
    FROM logins GROUP BY user_id
)
SELECT * FROM install_totals FULL JOIN login_totals USING (user_id)
