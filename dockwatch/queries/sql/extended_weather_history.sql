-- uses: current_weather, past_weather
SELECT * FROM current_weather
UNION ALL
SELECT * FROM past_weather ANTI JOIN current_weather USING (city, forecast_at)
