WITH days AS (
    SELECT ticker, trade_date, count(*) AS n_quotes, coalesce(sum(trade_vol), 0)::BIGINT AS day_vol,
        avg(price) FILTER (isfinite(price)) AS avg_price
    FROM prices GROUP BY ALL
)
SELECT *, (sum(day_vol) OVER (PARTITION BY ticker ORDER BY trade_date))::BIGINT AS cum_total_vol
FROM days
