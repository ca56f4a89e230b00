SELECT row_number() OVER (ORDER BY trade_date DESC, ticker, trade_period NULLS FIRST, quote_id) AS row_position,
    quote_id, trade_date, ticker, trade_period
FROM prices
