WITH quotes AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM prices
)
SELECT quote_id,
    row_number() OVER (
        PARTITION BY ticker ORDER BY trade_date DESC, trade_period DESC NULLS LAST, quote_id DESC
    ) AS days_lookback,
    row_number() OVER (
        PARTITION BY ticker, exchange_code ORDER BY trade_date DESC, trade_period NULLS FIRST, quote_id
    ) AS exchange_lookback,
    lag(price) OVER in_time AS last_day_px,
    lead(price) OVER in_time AS next_day_px,
    percent_rank() OVER (PARTITION BY ticker, trade_year ORDER BY price NULLS FIRST) AS perc_price,
    (sum(trade_vol) OVER (in_time ROWS 3 PRECEDING))::BIGINT AS volume_3day,
    (sum(trade_vol) OVER (in_time ROWS UNBOUNDED PRECEDING))::BIGINT AS cum_total_vol,
    (sum(trade_vol) OVER whole_ticker)::BIGINT AS total_vol,
    avg(trade_vol) OVER whole_ticker AS avg_trade_vol,
    avg(price) OVER (in_time ROWS 19 PRECEDING) AS ma20
FROM quotes
WINDOW whole_ticker AS (PARTITION BY ticker),
    in_time AS (PARTITION BY ticker ORDER BY trade_date, trade_period NULLS FIRST, quote_id)
