-- uses: keyed_readings
SELECT city, station_id, updated_at, count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    avg(bikes) FILTER (NOT is_late) AS bikes, avg(capacity) FILTER (NOT is_late) AS capacity
FROM (
    SELECT *, date_trunc('hour', last_reported) AS updated_at, polled_at >= updated_at + INTERVAL 2 HOUR AS is_late
    FROM keyed_readings
    WHERE last_reported IS NOT NULL
)
GROUP BY ALL
