SELECT try_cast(message ->> '$.Zipcode' AS INTEGER) AS zip_number, record_id,
    message ->> '$.ZipCodeType' AS zip_code_type, message ->> '$.State' AS state
FROM (SELECT record_id, CASE WHEN json_valid(payload) THEN payload END AS message FROM zip_records)
WHERE regexp_full_match(message ->> '$.Zipcode', '[0-9]{1,9}')
QUALIFY row_number() OVER (PARTITION BY zip_number ORDER BY record_id DESC) = 1
