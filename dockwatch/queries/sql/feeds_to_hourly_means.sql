-- uses: all_feed_stations
SELECT city, station_id,
    date_trunc('hour', CASE
        WHEN regexp_full_match(last_reported, '-?\d+(\.\d+)?')
            AND TRY_CAST(split_part(last_reported, '.', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(CAST(split_part(last_reported, '.', 1) AS BIGINT) * 1000000)
    END) AS updated_at,
    count(*) AS readings, avg(bikes) AS bikes, avg(capacity) AS capacity
FROM all_feed_stations
WHERE station_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY ALL
