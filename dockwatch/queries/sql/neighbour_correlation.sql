-- uses: station_distances, observed_hours
SELECT p.city, p.station_id AS station_a, p.other_id AS station_b, distance_m, count(*) AS shared_hours,
    CASE WHEN count(DISTINCT a.bikes) > 1 AND count(DISTINCT b.bikes) > 1 THEN corr(a.bikes, b.bikes) END
        AS correlation
FROM station_distances AS p
JOIN observed_hours AS a ON a.city = p.city AND a.station_id = p.station_id
JOIN observed_hours AS b ON b.city = p.city AND b.station_id = p.other_id AND b.updated_at = a.updated_at
WHERE distance_m <= 300 AND p.station_id < p.other_id
GROUP BY ALL
HAVING count(*) >= 24
