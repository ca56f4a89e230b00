SELECT (row_number() OVER (ORDER BY received_at DESC, quote_id DESC))::INTEGER AS row_position,
    quote_id, ticker, received_at
FROM prices
QUALIFY row_position <= 4
