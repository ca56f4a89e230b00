WITH numbered AS (
    SELECT DISTINCT user_id, (dense_rank() OVER (ORDER BY app_id) - 1)::INTEGER AS column_number
    FROM installs WHERE app_id IS NOT NULL
)
SELECT user_id, list(column_number ORDER BY column_number) AS app_columns,
    (SELECT count(DISTINCT app_id) FROM installs)::INTEGER AS n_columns
FROM numbered
GROUP BY user_id
