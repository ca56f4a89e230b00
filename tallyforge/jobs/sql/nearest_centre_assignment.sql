WITH points AS (
    SELECT line_id,
        try_cast(split_part(line_text, chr(9), 1) AS BIGINT) AS x,
        try_cast(split_part(line_text, chr(9), 2) AS BIGINT) AS y
    FROM point_lines WHERE regexp_matches(line_text || chr(9), '^( *[+-]?[0-9]{1,9} *\t){2}')
), gaps AS (
    SELECT line_id, c::INTEGER AS cluster,
        x - (160000 + 230000 * (c % 4)) AS dx, y - (160000 + 230000 * (c // 4)) AS dy
    FROM points, range(15) AS centres(c)
)
SELECT line_id, cluster, dx * dx + dy * dy AS squared_distance
FROM gaps
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY squared_distance, cluster) = 1
