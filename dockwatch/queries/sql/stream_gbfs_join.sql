-- uses: typed_records
SELECT s.response_id, s.pos, s.city, s.station_id, s.fetched_at, s.bikes,
    i.fetched_at AS information_at, i.station_name, i.capacity
FROM typed_records AS s
LEFT JOIN (SELECT * FROM typed_records WHERE kind = 'information') AS i
    ON i.city = s.city AND i.station_id = s.station_id
    AND i.fetched_at BETWEEN s.fetched_at - INTERVAL 600 SECOND AND s.fetched_at
WHERE s.kind = 'status' AND s.station_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.response_id, s.pos ORDER BY i.fetched_at DESC, i.response_id DESC, i.pos DESC
) = 1
