-- uses: same_day_last_week
SELECT city, station_id, avg(bikes) AS baseline FROM same_day_last_week GROUP BY ALL
