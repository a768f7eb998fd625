-- uses: station_distances
SELECT city, station_id,
    CAST(row_number() OVER (PARTITION BY city, station_id ORDER BY distance_m, other_id) AS INTEGER) AS place,
    other_id, distance_m, other_bikes
FROM station_distances
WHERE distance_m <= 1000 AND other_bikes >= 1
QUALIFY place <= 3
