-- uses: message_readings
SELECT city, station_id, last_reported AS updated_at, bikes, capacity
FROM message_readings
WHERE city IS NOT NULL AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, station_id ORDER BY message_id DESC, pos DESC) = 1
