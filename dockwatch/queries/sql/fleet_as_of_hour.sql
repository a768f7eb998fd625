-- uses: station_reports
SELECT city, as_of, count(*) AS stations, CAST(sum(s.bikes) AS BIGINT) AS bikes,
    count(*) FILTER (s.bikes = 0) AS empty_stations, max(date_diff('second', last_reported, as_of)) AS oldest_seconds
FROM (
    SELECT *
    FROM (SELECT *, date_trunc('hour', last_reported) + to_hours(unnest([0, 1, 2])) AS as_of FROM station_reports)
    WHERE last_reported <= as_of AND as_of < last_reported + INTERVAL 2 HOUR
    QUALIFY last_reported = max(last_reported) OVER (PARTITION BY city, station_id, as_of)
) AS s
GROUP BY ALL
