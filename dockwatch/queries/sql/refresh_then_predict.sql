-- uses: refresh_weather, daily_occupancy
SELECT city, station_id, forecast_at, proba_rain,
    CASE WHEN proba_rain < 50 THEN avg_bikes / 2 ELSE avg_bikes END AS prediction
FROM daily_occupancy JOIN refresh_weather USING (city)
WHERE report_day = (SELECT CAST(max(run_at) AT TIME ZONE 'UTC' AS DATE) - 7 FROM forecast_responses)
