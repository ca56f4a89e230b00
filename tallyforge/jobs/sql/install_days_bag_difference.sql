SELECT user_id, installed_at::DATE AS activity_date FROM installs
EXCEPT ALL
SELECT user_id, activity_date FROM logins
