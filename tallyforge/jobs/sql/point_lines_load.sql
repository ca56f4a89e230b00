WITH lines AS (
    SELECT line_id, line_text, string_split(line_text, chr(9)) AS fields FROM point_lines
)
SELECT line_id,
    CASE WHEN regexp_full_match(coalesce(line_text, ''), ' *') THEN 'blank'
        WHEN len(fields) < 2 THEN 'too_few_fields'
        WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]{1,9} *')
            AND regexp_full_match(fields[2], ' *[+-]?[0-9]{1,9} *') THEN 'ok'
        ELSE 'not_integer' END AS status,
    CASE WHEN status = 'ok' THEN try_cast(fields[1] AS INTEGER) END AS col1,
    CASE WHEN status = 'ok' THEN try_cast(fields[2] AS INTEGER) END AS col2
FROM lines
