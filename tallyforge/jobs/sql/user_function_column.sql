WITH reports AS (
    SELECT DISTINCT report_id, list_filter(recent_longitudes, lambda reading: isfinite(reading)) AS readings
    FROM ship_tracks
)
SELECT report_id, list_median(readings) AS median_longitude
FROM reports
