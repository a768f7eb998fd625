-- uses: logged_hours, stored_hours
SELECT * EXCLUDE (readings) FROM logged_hours
UNION ALL
SELECT * FROM stored_hours ANTI JOIN logged_hours USING (city, station_id, updated_at)
