-- uses: observed_hours
SELECT city, station_id, CAST(updated_at AS DATE) AS report_day, count(*) AS hours_seen,
    avg(bikes) AS avg_bikes, min(bikes) AS min_bikes, max(bikes) AS max_bikes,
    CAST(first(hour(updated_at) ORDER BY bikes DESC, updated_at) AS INTEGER) AS peak_hour,
    avg(bikes / capacity) FILTER (capacity > 0) AS avg_occupancy_rate,
    count(*) FILTER (bikes < 1) AS empty_hours, count(*) FILTER (capacity > 0 AND bikes >= capacity) AS full_hours
FROM observed_hours
GROUP BY ALL
