-- uses: report_steps
SELECT city, station_id, date_trunc('hour', last_reported) AS hour_start, count(*) AS step_count,
    CAST(sum(greatest(-change, 0)) AS BIGINT) AS taken, CAST(sum(greatest(change, 0)) AS BIGINT) AS returned
FROM report_steps
GROUP BY ALL
