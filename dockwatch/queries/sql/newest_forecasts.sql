-- uses: forecast_records
SELECT city, forecast_at, proba_rain, run_at
FROM forecast_records
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY city, forecast_at ORDER BY run_at DESC, response_id DESC, pos DESC) = 1
