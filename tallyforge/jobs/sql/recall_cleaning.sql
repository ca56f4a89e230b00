WITH latest AS (
    SELECT * FROM recalls
    WHERE postal_code IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND address_1 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY received_at DESC, entry_id DESC) = 1
)
SELECT recall_number AS id, report_date, product_type AS type, product_description, city
FROM latest
WHERE report_date BETWEEN TIMESTAMP '2013-01-01' AND TIMESTAMP '2015-01-11'
