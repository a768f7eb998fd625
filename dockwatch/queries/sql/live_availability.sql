-- uses: streamed_hours, streamed_state, stored_hours
SELECT 'hourly' AS target_table, * EXCLUDE (readings) FROM streamed_hours
UNION ALL
SELECT 'hourly', * FROM stored_hours ANTI JOIN streamed_hours USING (city, station_id, updated_at)
UNION ALL
SELECT 'realtime', * FROM streamed_state
