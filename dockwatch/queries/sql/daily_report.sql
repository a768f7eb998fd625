-- uses: nightly_rows, stored_days
SELECT * EXCLUDE (hourly_rows) FROM nightly_rows
UNION ALL
SELECT * FROM stored_days ANTI JOIN nightly_rows USING (city, station_id, updated_at)
