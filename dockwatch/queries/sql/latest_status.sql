-- uses: keyed_readings
SELECT city, station_id, last_reported AS updated_at, bikes, capacity
FROM keyed_readings
QUALIFY row_number() OVER (PARTITION BY city, station_id ORDER BY last_reported DESC NULLS LAST, seq DESC) = 1
