SELECT * REPLACE (last_reported AT TIME ZONE 'UTC' AS last_reported, polled_at AT TIME ZONE 'UTC' AS polled_at)
FROM station_readings
