-- uses: forecast_records
SELECT city, forecast_at, count(*) AS runs, arg_min(proba_rain, run_at) AS first_proba,
    arg_max(proba_rain, run_at) AS last_proba, max(abs(proba_rain - earlier)) AS largest_change,
    count(*) FILTER ((proba_rain < 50) <> (earlier < 50)) AS flips
FROM (
    SELECT *, lag(proba_rain) OVER (PARTITION BY city, forecast_at ORDER BY run_at) AS earlier
    FROM (
        SELECT * FROM forecast_records
        WHERE verdict = 'accepted' AND proba_rain IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY city, forecast_at, run_at ORDER BY response_id DESC, pos DESC) = 1
    )
)
GROUP BY ALL
