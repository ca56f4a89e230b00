SELECT classes.age_class, jobs.occupation, count(account_id) AS n_accounts
FROM (SELECT DISTINCT age_class FROM credit_accounts) AS classes
JOIN (SELECT DISTINCT occupation FROM credit_accounts) AS jobs ON true
LEFT JOIN credit_accounts AS accounts
    ON accounts.age_class IS NOT DISTINCT FROM classes.age_class
    AND accounts.occupation IS NOT DISTINCT FROM jobs.occupation
GROUP BY ALL
