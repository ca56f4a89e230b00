SELECT quote_id, trade_date, event_flag,
    (trade_date - max(CASE WHEN event_flag = 1 THEN trade_date END) OVER earlier)::INTEGER AS days_since_event,
    coalesce(days_since_event::VARCHAR, 'NA') || ' days' AS tae
FROM prices
WINDOW earlier AS (
    ORDER BY trade_date, trade_period NULLS FIRST, quote_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
