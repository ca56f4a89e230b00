SELECT ticker, (row_number() OVER newest_first)::INTEGER AS days_lookback, quote_id, trade_date,
    CASE WHEN isfinite(price) THEN price END AS price
FROM prices
WINDOW newest_first AS (PARTITION BY ticker ORDER BY trade_date DESC, trade_period DESC NULLS LAST, quote_id DESC)
QUALIFY days_lookback <= 5
