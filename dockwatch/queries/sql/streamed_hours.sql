-- uses: message_readings
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
    count(*) AS readings, avg(bikes) AS bikes, avg(capacity) AS capacity
FROM message_readings
WHERE city IS NOT NULL AND station_id IS NOT NULL AND last_reported IS NOT NULL
GROUP BY ALL
