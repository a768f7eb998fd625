-- uses: stored_hours, current_weather
SELECT city, station_id, forecast_at, proba_rain, count(*) AS samples, avg(bikes) AS baseline,
    CASE WHEN proba_rain < 50 THEN baseline / 2 ELSE baseline END AS prediction
FROM stored_hours JOIN current_weather USING (city)
WHERE bikes IS NOT NULL AND updated_at >= '2024-01-10' AND updated_at < '2024-01-17'
    AND hour(updated_at) = hour(forecast_at)
GROUP BY city, station_id, forecast_at, proba_rain
