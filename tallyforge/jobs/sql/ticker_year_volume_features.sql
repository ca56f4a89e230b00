SELECT quote_id,
    (sum(trade_vol) OVER whole_year)::BIGINT AS year_total_vol,
    avg(trade_vol) OVER whole_year AS year_avg_vol,
    (sum(trade_vol) OVER (in_time ROWS 2 PRECEDING))::BIGINT AS rolling_vol_3
FROM prices
WINDOW whole_year AS (PARTITION BY ticker, trade_year),
    in_time AS (PARTITION BY ticker ORDER BY trade_date, trade_period NULLS FIRST, quote_id)
