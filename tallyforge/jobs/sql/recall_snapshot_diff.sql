WITH entries AS (
    SELECT 'new' AS side, * FROM recalls
    UNION ALL SELECT 'old', * FROM recalls WHERE received_at < TIMESTAMP '2015-01-01'
), snapshots AS (
    SELECT side, recall_number, report_date, product_description, city
    FROM entries WHERE recall_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY side, recall_number ORDER BY received_at DESC, entry_id DESC) = 1
)
SELECT * FROM snapshots
QUALIFY count(*) OVER (PARTITION BY recall_number, report_date, product_description, city) = 1
