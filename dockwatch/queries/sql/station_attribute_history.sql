-- uses: message_elements
SELECT city, station_id, CAST(row_number() OVER versions AS INTEGER) AS version_no, station_name, lat, lon, capacity,
    published_at AS valid_from, lead(published_at) OVER versions AS valid_to
FROM (
    SELECT *
    FROM (
        SELECT *, struct_pack(station_name, lat, lon, capacity) AS attributes
        FROM message_elements
        WHERE city IS NOT NULL AND station_id IS NOT NULL
        QUALIFY pos = max(pos) OVER (PARTITION BY city, station_id, message_id)
    )
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY city, station_id ORDER BY message_id)
)
WINDOW versions AS (PARTITION BY city, station_id ORDER BY message_id)
