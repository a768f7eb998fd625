SELECT city, forecast_at AT TIME ZONE 'UTC' AS forecast_at, proba_rain FROM weather
