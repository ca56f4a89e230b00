WITH reports AS (
    SELECT DISTINCT report_id, list_filter(recent_longitudes, lambda reading: isfinite(reading)) AS readings
    FROM ship_tracks
)
SELECT report_id, coalesce(len(readings), 0)::INTEGER AS n_readings, list_avg(readings) AS avg_longitude
FROM reports
