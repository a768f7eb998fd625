-- uses: station_catalog
SELECT a.city, a.station_id, b.station_id AS other_id, b.bikes AS other_bikes,
    CAST(round(2 * 6371000 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    )))) AS INTEGER) AS distance_m
FROM station_catalog AS a JOIN station_catalog AS b ON a.city = b.city AND a.station_id <> b.station_id
WHERE a.located AND b.located
