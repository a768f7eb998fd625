-- uses: corrected_intake
SELECT city, station_id, date_trunc('hour', last_reported) AS updated_at,
    count(*) AS readings, avg(bikes) AS bikes, avg(capacity) AS capacity
FROM corrected_intake JOIN feed_registry USING (city)
WHERE NOT contains(url, '.json') AND station_id IS NOT NULL AND last_reported IS NOT NULL
GROUP BY ALL
