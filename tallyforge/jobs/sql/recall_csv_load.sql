SELECT * REPLACE (
    replace(recall_number, chr(13), '') AS recall_number,
    replace(product_type, chr(13), '') AS product_type,
    replace(product_description, chr(13), '') AS product_description,
    replace(address_1, chr(13), '') AS address_1,
    replace(city, chr(13), '') AS city,
    replace(postal_code, chr(13), '') AS postal_code,
    replace(country, chr(13), '') AS country
)
FROM recalls
