-- uses: keyed_readings
SELECT *,
    bikes = 0 AND polled_at >= INTERVAL 30 MINUTE
        + first(polled_at) OVER (PARTITION BY city, station_id, refills, bikes ORDER BY seq) AS overdue
FROM (
    SELECT *, count(*) FILTER (bikes > 0) OVER arrival AS refills,
        count(*) FILTER (bikes >= 3) OVER arrival - CAST(bikes >= 3 AS INTEGER) AS earlier_restocks
    FROM (SELECT DISTINCT * FROM keyed_readings WHERE bikes >= 0)
    WINDOW arrival AS (PARTITION BY city, station_id ORDER BY seq)
)
