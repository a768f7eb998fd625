-- uses: keyed_readings
SELECT city, station_id, last_reported, arg_max(bikes, seq) AS bikes
FROM keyed_readings AS r
WHERE last_reported IS NOT NULL AND r.bikes >= 0
GROUP BY ALL
