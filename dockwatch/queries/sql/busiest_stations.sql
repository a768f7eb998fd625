-- uses: report_steps
SELECT city, report_day,
    CAST(row_number() OVER (PARTITION BY city, report_day ORDER BY movements DESC, station_id) AS INTEGER) AS place,
    station_id, movements, movements / sum(movements) OVER (PARTITION BY city, report_day) AS city_share
FROM (
    SELECT city, CAST(last_reported AS DATE) AS report_day, station_id, CAST(sum(abs(change)) AS BIGINT) AS movements
    FROM report_steps
    GROUP BY ALL
)
WHERE movements > 0
QUALIFY place <= 10
