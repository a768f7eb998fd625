-- uses: streamed_hours, streamed_state
SELECT h.*, s.updated_at AS current_at, s.bikes AS current_bikes
FROM streamed_hours AS h JOIN streamed_state AS s USING (city, station_id)
