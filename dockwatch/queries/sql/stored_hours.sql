SELECT city, station_id, updated_at AT TIME ZONE 'UTC' AS updated_at, bikes, capacity FROM station_hours
