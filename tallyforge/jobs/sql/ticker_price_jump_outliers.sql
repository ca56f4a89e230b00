WITH ratios AS (
    SELECT quote_id, ticker, price / lag(price) OVER in_time AS price_ratio
    FROM prices WHERE isfinite(price) AND price > 0
    WINDOW in_time AS (PARTITION BY ticker ORDER BY trade_date, trade_period NULLS FIRST, quote_id)
), quartiles AS (
    SELECT ticker, quantile_cont(price_ratio, 0.25) AS q1, quantile_cont(price_ratio, 0.75) AS q3
    FROM ratios GROUP BY ticker
)
SELECT quote_id, ticker, price_ratio, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM ratios JOIN quartiles USING (ticker)
WHERE price_ratio < lower_bound - 1e-9 OR price_ratio > upper_bound + 1e-9
