-- uses: message_elements
SELECT city, station_id, station_name, lat, lon, capacity, bikes,
    min(published_at) OVER station AS first_seen, max(published_at) OVER station AS last_seen,
    count(DISTINCT message_id) OVER station AS messages,
    coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0), false) AS located
FROM message_elements
WHERE city IS NOT NULL AND station_id IS NOT NULL
WINDOW station AS (PARTITION BY city, station_id)
QUALIFY row_number() OVER (PARTITION BY city, station_id ORDER BY message_id DESC, pos DESC) = 1
