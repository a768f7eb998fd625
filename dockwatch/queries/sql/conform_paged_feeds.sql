-- uses: paged_report_times
SELECT response_id, pos, poll_id, city, station_id, station_name, lat, lon, capacity, bikes, docks,
    is_installed, is_renting, is_returning,
    CASE layout WHEN 'id' THEN time_text ELSE wall_clock_epoch END AS last_reported
FROM typed_records JOIN paged_report_times USING (response_id, pos)
