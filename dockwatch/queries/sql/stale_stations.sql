-- uses: keyed_readings
SELECT city, station_id, max(polled_at) AS last_polled, newest_report,
    date_diff('second', newest_report, max(polled_at)) AS silent_seconds,
    count(DISTINCT seq) FILTER (last_reported = newest_report) AS echoes
FROM (SELECT *, max(last_reported) OVER (PARTITION BY city, station_id) AS newest_report FROM keyed_readings)
GROUP BY city, station_id, newest_report
HAVING newest_report IS NULL OR silent_seconds > 3600
