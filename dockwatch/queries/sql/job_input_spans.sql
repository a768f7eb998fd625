-- uses: stored_hours
SELECT city, count(*) AS hourly_rows, job, span_start, span_start + INTERVAL 23 HOUR AS span_end
FROM stored_hours
JOIN (VALUES ('report', TIMESTAMP '2024-01-16'), ('prediction', TIMESTAMP '2024-01-10')) AS jobs (job, span_start)
    ON updated_at >= span_start AND updated_at < span_start + INTERVAL 23 HOUR
GROUP BY ALL
