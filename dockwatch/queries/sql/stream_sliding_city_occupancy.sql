-- uses: logged_readings
SELECT city, window_start, count(*) AS readings, count(*) FILTER (bikes = 0) AS empty_readings,
    sum(bikes) / sum(capacity) AS occupancy_rate
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, last_reported) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM logged_readings
    WHERE city IS NOT NULL AND last_reported IS NOT NULL AND bikes >= 0 AND capacity > 0
)
GROUP BY ALL
