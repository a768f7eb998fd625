-- uses: keyed_readings
SELECT city, offset_seconds, CAST(sum(count(*)) OVER (PARTITION BY city) AS BIGINT) AS reports,
    count(*) / reports AS agreeing_share
FROM (
    SELECT city, CAST(floor((epoch(last_reported - min(polled_at)) + 900) / 1800) * 1800 AS BIGINT) AS offset_seconds
    FROM keyed_readings
    WHERE last_reported IS NOT NULL
    GROUP BY city, station_id, last_reported
)
GROUP BY city, offset_seconds
QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, abs(offset_seconds), offset_seconds DESC) = 1
