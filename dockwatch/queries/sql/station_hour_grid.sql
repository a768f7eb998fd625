-- uses: stored_hours
SELECT g.city, g.station_id, hour_start, updated_at AS source_at, bikes, capacity,
    updated_at IS NOT DISTINCT FROM hour_start AS observed
FROM (
    SELECT *,
        unnest(generate_series(TIMESTAMP '2023-12-18', TIMESTAMP '2024-01-16 20:00:00', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT city, station_id FROM stored_hours)
) AS g
ASOF LEFT JOIN (SELECT * FROM stored_hours WHERE bikes IS NOT NULL AND updated_at >= '2023-12-18') AS s
    ON s.city = g.city AND s.station_id = g.station_id AND g.hour_start >= s.updated_at
