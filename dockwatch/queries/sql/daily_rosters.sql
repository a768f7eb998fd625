-- uses: stored_hours
SELECT city, CAST(updated_at AS DATE) AS report_day, list(DISTINCT station_id) AS ids FROM stored_hours GROUP BY ALL
