-- uses: keyed_readings
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
    count(*) AS readings, avg(bikes) AS bikes, avg(capacity) AS capacity
FROM keyed_readings
WHERE last_reported IS NOT NULL
GROUP BY ALL
