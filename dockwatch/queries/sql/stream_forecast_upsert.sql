-- uses: newest_forecasts, past_weather
SELECT * FROM newest_forecasts
UNION ALL
SELECT *, NULL FROM past_weather ANTI JOIN newest_forecasts USING (city, forecast_at)
