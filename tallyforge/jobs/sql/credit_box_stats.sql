WITH measures AS (
    SELECT 'age_years' AS column_name, age_years::DOUBLE AS x FROM credit_accounts
    UNION ALL SELECT 'credit_amount', credit_amount FROM credit_accounts WHERE isfinite(credit_amount)
    UNION ALL VALUES ('age_years', NULL), ('credit_amount', NULL)
), quartiles AS (
    SELECT column_name, count(x) AS n_values,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM measures GROUP BY column_name
), checked AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measures JOIN quartiles USING (column_name)
)
SELECT column_name, n_values, q1, median, q3,
    min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM checked
GROUP BY ALL
