SELECT recall_number, entry_id, report_date, product_type, city, received_at
FROM recalls
WHERE recall_number || postal_code || city || country || address_1 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recall_number ORDER BY received_at DESC, entry_id DESC) = 1
