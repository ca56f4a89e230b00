WITH budgets AS (
    SELECT line_id, list_transform(string_split(line_text, ','), lambda field: try_cast(field AS DOUBLE)) AS fields
    FROM advertising_lines
    WHERE regexp_full_match(line_text || ',', '((-?[0-9]{1,15}(\.[0-9]+)?)?,){4}')
)
SELECT line_id, fields[1] AS a, fields[2] AS b, fields[3] AS paper
FROM budgets
WHERE paper < 20 AND a > 100
