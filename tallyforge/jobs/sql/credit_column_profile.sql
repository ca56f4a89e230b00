WITH layout(column_name, column_position, data_type) AS (
    VALUES
        ('account_id', 1, 'bigint'),
        ('sex', 2, 'string'),
        ('age_years', 3, 'int'),
        ('age_class', 4, 'string'),
        ('occupation', 5, 'string'),
        ('no_of_dependents', 6, 'int'),
        ('duration_months', 7, 'int'),
        ('account_balance', 8, 'double'),
        ('credit_amount', 9, 'double')
), cells AS (
    UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM credit_accounts) ON COLUMNS(*) INTO NAME column_name VALUE cell
), typed AS (
    SELECT *, data_type <> 'string' AS is_numeric,
        CASE WHEN is_numeric AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN NOT is_numeric THEN cell END AS word
    FROM layout LEFT JOIN cells USING (column_name)
)
SELECT column_name, column_position, data_type, is_numeric,
    (SELECT count(*) FROM credit_accounts) - count(number) - count(word) AS n_missing,
    count(DISTINCT number) + count(DISTINCT word) AS n_distinct, min(number) AS min_value, max(number) AS max_value
FROM typed
GROUP BY column_name, column_position, data_type, is_numeric
