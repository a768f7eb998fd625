-- uses: streamed_hours, streamed_state
SELECT output, city, count(*) AS stored_rows
FROM (
    SELECT 'hourly' AS output, city FROM streamed_hours
    UNION ALL SELECT 'state', city FROM streamed_state
    UNION ALL SELECT 'readings', city FROM message_readings
    UNION ALL SELECT 'quarantine', city FROM message_readings WHERE city IS NULL OR station_id IS NULL
)
GROUP BY ALL
