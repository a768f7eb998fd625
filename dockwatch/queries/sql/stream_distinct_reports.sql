-- uses: message_readings
SELECT DISTINCT city, station_id, last_reported, bikes, capacity
FROM message_readings
WHERE city IS NOT NULL AND station_id IS NOT NULL AND last_reported IS NOT NULL
