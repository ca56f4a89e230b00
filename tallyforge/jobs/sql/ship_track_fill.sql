WITH reports AS (
    SELECT DISTINCT report_id, ship_name, timestamplast, CASE WHEN isfinite(longitude) THEN longitude END AS known
    FROM ship_tracks
)
SELECT report_id, ship_name, timestamplast,
    last_value(known IGNORE NULLS) OVER (in_time ROWS UNBOUNDED PRECEDING) AS longitude_ffill,
    first_value(known IGNORE NULLS) OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS longitude_bfill
FROM reports
WINDOW in_time AS (PARTITION BY ship_name ORDER BY timestamplast, report_id)
