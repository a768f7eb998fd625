-- uses: daily_occupancy, past_weather
SELECT h.city, updated_at, bikes, proba_rain, avg_bikes AS baseline
FROM stored_hours AS h
JOIN past_weather AS w ON w.city = h.city AND forecast_at = updated_at
JOIN daily_occupancy AS d
    ON d.city = h.city AND d.station_id = h.station_id AND report_day = CAST(updated_at AS DATE) - 7
WHERE bikes IS NOT NULL AND avg_bikes IS NOT NULL
