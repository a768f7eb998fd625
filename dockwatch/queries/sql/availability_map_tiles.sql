-- uses: station_catalog
SELECT zoom,
    CAST(least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1) AS INTEGER) AS tile_x,
    CAST(floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2) AS INTEGER) AS tile_y,
    count(*) AS stations, CAST(sum(bikes) AS BIGINT) AS bikes, CAST(sum(capacity) AS BIGINT) AS capacity,
    count(*) FILTER (bikes = 0) AS empty_stations
FROM (SELECT *, unnest([10, 13, 16]) AS zoom FROM station_catalog WHERE located AND abs(lat) <= 85)
GROUP BY ALL
