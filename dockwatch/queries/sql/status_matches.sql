-- uses: station_information
SELECT response_id, pos, poll_id, city, station_id, i.station_name, i.lat, i.lon, i.capacity, bikes, docks,
    is_installed, is_renting, is_returning, last_reported, i.station_id IS NOT NULL AS matched
FROM typed_records LEFT JOIN station_information AS i USING (city, poll_id, station_id)
WHERE kind = 'status'
