SELECT ticker, count(*) AS n_prices,
    quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3
FROM prices
WHERE isfinite(price)
GROUP BY ticker
