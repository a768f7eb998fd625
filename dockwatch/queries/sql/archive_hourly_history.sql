-- uses: stored_hours
SELECT city, CAST(updated_at AS DATE) AS report_day,
    CASE WHEN updated_at < '2024-01-10' THEN 'archive' ELSE 'live' END AS tier,
    count(*) AS stored_rows, count(DISTINCT station_id) AS stations, sum(bikes) AS total_bikes
FROM stored_hours
GROUP BY ALL
