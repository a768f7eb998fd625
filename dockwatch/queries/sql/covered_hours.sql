-- uses: stored_hours
SELECT DISTINCT city, station_id, date_trunc('hour', updated_at) AS covered FROM stored_hours WHERE bikes IS NOT NULL
