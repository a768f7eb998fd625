-- uses: stored_hours
SELECT ['city_day', 'city', 'day', 'all'][grouping(city, report_day) + 1] AS grain, city, report_day,
    count(*) AS samples, count(DISTINCT (city, station_id)) AS stations,
    avg(bikes) AS avg_bikes, avg(bikes / capacity) AS avg_occupancy_rate
FROM (SELECT *, CAST(updated_at AS DATE) AS report_day FROM stored_hours WHERE bikes IS NOT NULL AND capacity > 0)
GROUP BY CUBE (city, report_day)
HAVING count(*) > 0
