-- uses: observed_hours
SELECT city, station_id, CAST(isodow(updated_at) AS INTEGER) AS day_of_week,
    CAST(hour(updated_at) AS INTEGER) AS hour_of_day, count(*) AS samples, avg(bikes) AS avg_bikes,
    median(bikes) AS median_bikes, count(*) FILTER (bikes < 1) / count(*) AS empty_share
FROM observed_hours
GROUP BY ALL
