-- uses: daily_occupancy
SELECT city, station_id, report_day + INTERVAL 23 HOUR AS updated_at, hourly_rows, avg_bikes, avg_occupancy_rate
FROM daily_occupancy
