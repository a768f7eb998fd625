-- uses: typed_records
SELECT city, poll_id, station_id, station_name, lat, lon, capacity
FROM typed_records
WHERE kind = 'information' AND station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, poll_id, station_id ORDER BY response_id DESC, pos DESC) = 1
