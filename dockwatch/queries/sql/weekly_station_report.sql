-- uses: stored_days
SELECT *,
    max(avg_occupancy_rate) OVER (
        PARTITION BY city, station_id ORDER BY week_start
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING
    ) AS previous_rate,
    avg(avg_occupancy_rate) OVER (PARTITION BY city, week_start) AS city_rate
FROM (
    SELECT city, station_id, CAST(date_trunc('week', updated_at) AS DATE) AS week_start, count(*) AS days_seen,
        avg(avg_bikes) AS avg_bikes, avg(avg_occupancy_rate) AS avg_occupancy_rate
    FROM stored_days
    GROUP BY ALL
)
