-- uses: nightly_rows
SELECT * FROM nightly_rows ORDER BY city, station_id LIMIT 20
