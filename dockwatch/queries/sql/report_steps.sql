-- uses: station_reports
SELECT *, bikes - lag(bikes) OVER in_time AS change,
    date_diff('second', lag(last_reported) OVER in_time, last_reported) AS step_seconds
FROM station_reports
WINDOW in_time AS (PARTITION BY city, station_id ORDER BY last_reported)
QUALIFY step_seconds <= 3600
