SELECT
    floor(try_cast(split_part(line_text, chr(9), 1) AS BIGINT) / 10000)::BIGINT * 10000 AS cell_col1,
    floor(try_cast(split_part(line_text, chr(9), 2) AS BIGINT) / 10000)::BIGINT * 10000 AS cell_col2,
    count(*) AS n_points
FROM point_lines
WHERE regexp_matches(line_text || chr(9), '^( *[+-]?[0-9]{1,9} *\t){2}')
GROUP BY ALL
