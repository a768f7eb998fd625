-- uses: keyed_readings
SELECT city, station_id, min(last_reported) AS started_at, max(last_reported) AS ended_at, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (follows_silence) OVER (PARTITION BY city, station_id ORDER BY last_reported) AS run
    FROM (
        SELECT *,
            last_reported > lag(last_reported) OVER (PARTITION BY city, station_id ORDER BY last_reported)
                + INTERVAL 30 MINUTE AS follows_silence
        FROM keyed_readings
        WHERE last_reported IS NOT NULL
    )
)
GROUP BY city, station_id, run
