-- uses: observed_hours, past_weather
SELECT h.city, CASE WHEN proba_rain < 50 THEN 'dry' WHEN proba_rain >= 50 THEN 'wet' ELSE 'unknown' END AS outlook,
    count(*) AS samples, avg(h.bikes / h.capacity) AS avg_occupancy_rate,
    avg(abs(h.bikes - earlier.bikes)) AS avg_turnover
FROM observed_hours AS h
LEFT JOIN past_weather AS w ON w.city = h.city AND forecast_at = h.updated_at
LEFT JOIN (SELECT * FROM observed_hours WHERE capacity > 0) AS earlier
    ON earlier.city = h.city AND earlier.station_id = h.station_id
    AND earlier.updated_at = h.updated_at - INTERVAL 1 HOUR
WHERE h.capacity > 0
GROUP BY ALL
