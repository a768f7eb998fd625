-- uses: station_reports
SELECT city, station_id, min(last_reported) AS started_at, max(last_reported) AS ended_at, bikes, count(*) AS reports
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY city, station_id ORDER BY last_reported)
        - row_number() OVER (PARTITION BY city, station_id, bikes ORDER BY last_reported) AS run
    FROM station_reports
)
WHERE bikes > 0
GROUP BY city, station_id, bikes, run
HAVING reports >= 10 AND ended_at >= started_at + INTERVAL 12 HOUR
