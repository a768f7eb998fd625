-- uses: stamped_days, stored_days
SELECT city, report_day, count(*) FILTER (state = 'correct') AS correct, count(*) FILTER (state = 'wrong') AS wrong,
    count(*) FILTER (state = 'missing') AS missing
FROM (
    SELECT city, CAST(updated_at AS DATE) AS report_day,
        CASE
            WHEN s.city IS NULL THEN 'missing'
            WHEN (s.avg_bikes IS NULL) <> (d.avg_bikes IS NULL) OR abs(s.avg_bikes - d.avg_bikes) > 1e-9
                OR (s.avg_occupancy_rate IS NULL) <> (d.avg_occupancy_rate IS NULL)
                OR abs(s.avg_occupancy_rate - d.avg_occupancy_rate) > 1e-9 THEN 'wrong'
            ELSE 'correct'
        END AS state
    FROM stamped_days AS d LEFT JOIN stored_days AS s USING (city, station_id, updated_at)
)
GROUP BY ALL
