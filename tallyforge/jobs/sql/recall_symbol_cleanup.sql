SELECT DISTINCT entry_id,
    replace(replace(replace(product_description, '$', 'X'), '#', 'Y'), ',', 'Z') AS translated,
    replace(replace(replace(product_description, '$', ''), '#', ''), ',', '') AS stripped
FROM recalls
