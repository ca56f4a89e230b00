WITH quotes AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM prices
)
SELECT quote_id,
    CASE WHEN price IS NOT NULL THEN
        (rank() OVER by_price + count(*) OVER by_price) / 2 / count(price) OVER (PARTITION BY ticker, trade_year)
    END AS rank_fraction
FROM quotes
WINDOW by_price AS (PARTITION BY ticker, trade_year ORDER BY price NULLS LAST)
