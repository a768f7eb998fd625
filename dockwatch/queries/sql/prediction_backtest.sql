-- uses: past_cases
SELECT city, CAST(updated_at AS DATE) AS report_day, count(*) AS cases, avg(abs(prediction - bikes)) AS mae,
    sqrt(avg((prediction - bikes) ** 2)) AS rmse, avg(abs(baseline - bikes)) AS baseline_mae
FROM (SELECT *, CASE WHEN proba_rain < 50 THEN baseline / 2 ELSE baseline END AS prediction FROM past_cases)
GROUP BY ALL
