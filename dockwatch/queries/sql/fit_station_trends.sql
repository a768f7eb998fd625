-- uses: stored_days
SELECT city, station_id, count(*) AS samples, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    CASE WHEN min(y) < max(y) THEN corr(y, x) ** 2 END AS r_squared
FROM (SELECT *, CAST(updated_at AS DATE) - DATE '2024-01-01' AS x, avg_bikes AS y FROM stored_days)
WHERE y IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT x) >= 7
