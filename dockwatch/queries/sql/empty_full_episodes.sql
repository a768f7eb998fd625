-- uses: keyed_readings
SELECT first(seq ORDER BY n) AS first_seq, city, station_id, shortage, min(polled_at) AS started_at,
    last(next_at ORDER BY n) AS ended_at, date_diff('second', started_at, ended_at) AS duration_seconds,
    count(*) AS readings
FROM (
    SELECT *, lead(polled_at) OVER in_time AS next_at, row_number() OVER in_time AS n,
        row_number() OVER (PARTITION BY city, station_id, shortage ORDER BY polled_at, seq) AS n_alike
    FROM (
        SELECT DISTINCT *, CASE WHEN bikes = 0 THEN 'empty' WHEN bikes >= capacity THEN 'full' END AS shortage
        FROM keyed_readings
        WHERE bikes >= 0 AND capacity > 0
    )
    WINDOW in_time AS (PARTITION BY city, station_id ORDER BY polled_at, seq)
)
WHERE shortage IS NOT NULL
GROUP BY city, station_id, shortage, n - n_alike
