-- uses: predict_availability, logged_readings
SELECT city, forecast_at, count(*) AS readings, avg(bikes) AS avg_bikes, avg(prediction) AS avg_prediction,
    avg(abs(bikes - prediction)) AS mae
FROM logged_readings JOIN predict_availability USING (city, station_id)
WHERE forecast_at = date_trunc('hour', last_reported) AND bikes IS NOT NULL AND prediction IS NOT NULL
GROUP BY ALL
