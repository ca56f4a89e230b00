WITH quotes AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM prices
)
SELECT quote_id, price, rank() OVER by_price AS price_rank, dense_rank() OVER by_price AS price_dense_rank
FROM quotes
WINDOW by_price AS (ORDER BY price DESC NULLS LAST)
