-- uses: past_cases
SELECT city, outlook, count(*) AS cases, any_value(f) AS factor, sqrt(avg((bikes - f * baseline) ** 2)) AS rmse
FROM (
    SELECT *, sum(baseline * bikes) OVER alike / nullif(sum(baseline * baseline) OVER alike, 0) AS f
    FROM (SELECT *, CASE WHEN proba_rain < 50 THEN 'dry' ELSE 'wet' END AS outlook FROM past_cases)
    WINDOW alike AS (PARTITION BY city, outlook)
)
GROUP BY ALL
