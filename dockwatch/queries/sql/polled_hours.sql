-- uses: keyed_readings
SELECT city, station_id, unnest(generate_series(min(polled_at), max(polled_at), INTERVAL 1 HOUR)) AS step_at
FROM keyed_readings
GROUP BY city, station_id
