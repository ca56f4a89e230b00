SELECT ticker, exchange_code, trade_date, trade_period, quote_id,
    CASE WHEN isfinite(price) THEN price END AS price, trade_vol, received_at
FROM prices
QUALIFY row_number() OVER (
    PARTITION BY ticker, exchange_code, trade_date, trade_period ORDER BY received_at DESC, quote_id DESC
) = 1
