WITH quotes AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM prices
)
SELECT ticker, count(*) AS n_quotes, count(price) AS n_prices,
    min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
    sum(trade_vol)::BIGINT AS total_vol, avg(trade_vol) AS avg_vol,
    min(trade_date) AS first_date, max(trade_date) AS last_date
FROM quotes
GROUP BY ticker
