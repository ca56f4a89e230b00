WITH accounts AS (
    SELECT occupation, credit_amount AS amount, duration_months AS duration,
        quantile_cont(credit_amount, 0.25) OVER () AS q1, quantile_cont(credit_amount, 0.75) OVER () AS q3
    FROM credit_accounts WHERE isfinite(credit_amount)
), checked AS (
    SELECT *, amount BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS kept FROM accounts
)
SELECT occupation, count(*) FILTER (NOT kept) AS n_outliers, count(*) FILTER (kept) AS n_kept,
    avg(amount) FILTER (kept) AS avg_amount, stddev_samp(amount) FILTER (kept) AS stddev_amount,
    nullif(corr(amount, duration) FILTER (kept), 'NaN'::DOUBLE) AS duration_corr
FROM checked
GROUP BY occupation
