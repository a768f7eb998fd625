-- uses: newest_forecasts
SELECT city, forecast_at, proba_rain
FROM newest_forecasts
WHERE run_at = (SELECT max(r.run_at) AT TIME ZONE 'UTC' FROM forecast_responses AS r)
