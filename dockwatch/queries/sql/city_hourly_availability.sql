-- uses: observed_hours
SELECT *,
    max(occupancy_rate) OVER (
        PARTITION BY city ORDER BY updated_at RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING
    ) AS rate_week_before
FROM (
    SELECT city, updated_at, count(*) AS stations, sum(h.bikes) AS bikes, sum(h.capacity) AS capacity,
        sum(h.bikes) / sum(h.capacity) AS occupancy_rate, count(*) FILTER (h.bikes < 1) AS empty_stations
    FROM observed_hours AS h
    WHERE h.capacity > 0
    GROUP BY ALL
)
