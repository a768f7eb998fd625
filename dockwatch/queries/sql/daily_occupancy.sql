-- uses: hours_with_occupancy
SELECT city, station_id, count(*) AS hourly_rows, avg(bikes) AS avg_bikes, avg(occupancy_rate) AS avg_occupancy_rate,
    CAST(updated_at AS DATE) AS report_day
FROM hours_with_occupancy
WHERE hour(updated_at) < 23
GROUP BY ALL
