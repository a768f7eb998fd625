-- uses: live_availability
SELECT city, station_id, TIMESTAMP '2024-01-16 23:00:00' AS updated_at, count(*) AS hourly_rows,
    avg(bikes) AS avg_bikes, avg(bikes / nullif(capacity, 0)) AS avg_occupancy_rate
FROM live_availability AS h
WHERE target_table = 'hourly' AND h.updated_at >= '2024-01-16' AND h.updated_at < '2024-01-16 23:00:00'
GROUP BY city, station_id
