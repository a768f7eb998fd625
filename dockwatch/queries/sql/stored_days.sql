SELECT * REPLACE (updated_at AT TIME ZONE 'UTC' AS updated_at) FROM station_days
