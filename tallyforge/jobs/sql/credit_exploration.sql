WITH measures AS (
    SELECT 'account_balance' AS name, account_balance::DOUBLE AS x FROM credit_accounts
    UNION ALL SELECT 'no_of_dependents', no_of_dependents FROM credit_accounts
), figures AS (
    SELECT name, [count(x), avg(x), stddev_samp(x), min(x), max(x)]
        || quantile_cont(x, [0.25, 0.5, 0.75]) AS figure
    FROM measures WHERE isfinite(x) GROUP BY name
)
SELECT
    unnest(['count', 'mean', 'stddev', 'min', 'max',
        '25%', '50%', '75%']) AS summary,
    unnest(coalesce((SELECT figure FROM figures WHERE name = 'account_balance'), [0])) AS account_balance,
    unnest(coalesce((SELECT figure FROM figures WHERE name = 'no_of_dependents'), [0])) AS no_of_dependents
