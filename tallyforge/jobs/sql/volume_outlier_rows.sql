WITH quartiles AS (
    SELECT quantile_cont(trade_vol::DOUBLE, 0.25) AS q1, quantile_cont(trade_vol::DOUBLE, 0.75) AS q3 FROM prices
)
SELECT quote_id, trade_vol, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM prices, quartiles
WHERE trade_vol < lower_bound OR trade_vol > upper_bound
