WITH calendar AS (
    SELECT ticker,
        unnest(generate_series(min(trade_date), (SELECT max(trade_date) FROM prices), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM prices GROUP BY ticker
), days AS (
    SELECT calendar.ticker, calendar_date, count(quote_id) AS n_quotes, coalesce(sum(trade_vol), 0)::BIGINT AS day_vol,
        last(price ORDER BY trade_period NULLS FIRST, quote_id) FILTER (isfinite(price)) AS day_close
    FROM calendar LEFT JOIN prices ON prices.ticker = calendar.ticker AND trade_date = calendar_date
    GROUP BY ALL
), closes AS (
    SELECT * EXCLUDE (day_close),
        last_value(day_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY calendar_date) AS close_price
    FROM days
)
SELECT *, avg(close_price) OVER (PARTITION BY ticker ORDER BY calendar_date ROWS 19 PRECEDING) AS ma20
FROM closes
