-- uses: hours_extended_by_log
SELECT n.* EXCLUDE (readings), CASE WHEN o.city IS NULL THEN 'inserted' ELSE 'replaced' END AS outcome,
    o.bikes AS old_bikes, o.capacity AS old_capacity, stored_rows
FROM logged_hours AS n
JOIN (SELECT city, station_id, count(*) AS stored_rows FROM hours_extended_by_log GROUP BY ALL) USING (city, station_id)
LEFT JOIN stored_hours AS o USING (city, station_id, updated_at)
