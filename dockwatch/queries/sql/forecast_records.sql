-- uses: forecast_cities, forecast_times
SELECT response_id, pos, run_at, insee, city, forecast_at, proba_rain,
    CASE WHEN city IS NULL THEN 'unknown_code' WHEN forecast_at IS NULL THEN 'bad_time' ELSE 'accepted' END AS verdict
FROM forecast_cities LEFT JOIN forecast_times USING (datetime)
