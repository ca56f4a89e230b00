WITH measures AS (
    SELECT 'price' AS name, price::DOUBLE AS x FROM prices
    UNION ALL SELECT 'trade_vol', trade_vol FROM prices
), figures AS (
    SELECT name, [count(x), avg(x), stddev_samp(x), min(x), max(x)]
        || quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) AS figure
    FROM measures WHERE isfinite(x) GROUP BY name
)
SELECT
    unnest(['count', 'mean', 'stddev', 'min', 'max',
        '0%', '10%', '20%', '30%', '40%', '50%', '60%', '70%', '80%', '90%', '100%']) AS summary,
    unnest(coalesce((SELECT figure FROM figures WHERE name = 'price'), [0])) AS price,
    unnest(coalesce((SELECT figure FROM figures WHERE name = 'trade_vol'), [0])) AS trade_vol
