SELECT ship_name,
    last(report_id ORDER BY timestamplast, report_id) AS last_report_id,
    max(timestamplast) AS last_report_at,
    last(longitude ORDER BY timestamplast, report_id) FILTER (isfinite(longitude)) AS longitude_filled,
    max(timestamplast) FILTER (isfinite(longitude)) AS longitude_at
FROM ship_tracks
GROUP BY ship_name
