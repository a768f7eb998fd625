-- uses: stamped_days, stored_days
SELECT * EXCLUDE (hourly_rows) FROM stamped_days
UNION ALL
SELECT * FROM stored_days ANTI JOIN stamped_days USING (city, station_id, updated_at)
