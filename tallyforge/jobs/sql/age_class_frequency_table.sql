WITH classes AS (
    SELECT age_class, count(x) AS credit_num, avg(x) AS credit_avg, min(x) AS credit_min, max(x) AS credit_max,
        100 * count(x) / nullif(sum(count(x)) OVER (), 0) AS "percent"
    FROM (SELECT age_class, CASE WHEN isfinite(credit_amount) THEN credit_amount END AS x FROM credit_accounts)
    GROUP BY age_class
)
SELECT *, lpad(round("percent")::INTEGER::VARCHAR, 5, ' ') || '%' AS percent_text
FROM classes
