SELECT record_id,
    message ->> '$.Zipcode' AS zipcode, message ->> '$.ZipCodeType' AS zip_code_type, message ->> '$.City' AS city
FROM (SELECT record_id, CASE WHEN json_valid(payload) THEN payload END AS message FROM zip_records)
