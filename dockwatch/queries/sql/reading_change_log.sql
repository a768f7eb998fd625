-- uses: keyed_readings
SELECT seq, city, station_id, polled_at, bikes, capacity, previous_bikes,
    coalesce(lead(n) OVER (PARTITION BY city, station_id ORDER BY seq), total + 1) - n AS readings
FROM (
    SELECT *, row_number() OVER arrival AS n, count(*) OVER (PARTITION BY city, station_id) AS total,
        lag(bikes) OVER arrival AS previous_bikes, lag(capacity) OVER arrival AS previous_capacity
    FROM (SELECT DISTINCT * FROM keyed_readings)
    WINDOW arrival AS (PARTITION BY city, station_id ORDER BY seq)
)
WHERE n = 1 OR bikes IS DISTINCT FROM previous_bikes OR capacity IS DISTINCT FROM previous_capacity
