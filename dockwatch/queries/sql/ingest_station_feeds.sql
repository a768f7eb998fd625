-- uses: published_polls, all_feed_stations
SELECT poll_id, city, CAST(count(pos) OVER (PARTITION BY city, poll_id) AS INTEGER) AS stations,
    station_id, station_name, lat, lon, capacity, bikes, docks,
    is_installed, is_renting, is_returning, last_reported
FROM published_polls LEFT JOIN all_feed_stations USING (city, poll_id)
