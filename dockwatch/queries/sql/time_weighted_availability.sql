-- uses: station_reports
SELECT city, station_id, hour_start, CAST(sum(held) AS BIGINT) AS covered_seconds,
    sum(held * h.bikes) / sum(held) AS bikes,
    CAST(coalesce(sum(held) FILTER (h.bikes = 0), 0) AS BIGINT) AS empty_seconds
FROM (
    SELECT *, epoch(least(held_until, hour_start + INTERVAL 1 HOUR) - greatest(last_reported, hour_start)) AS held
    FROM (
        SELECT *, date_trunc('hour', last_reported) + to_hours(unnest([0, 1])) AS hour_start,
            least(
                lead(last_reported) OVER (PARTITION BY city, station_id ORDER BY last_reported),
                last_reported + INTERVAL 1 HOUR
            ) AS held_until
        FROM station_reports
    )
) AS h
WHERE held > 0
GROUP BY ALL
