-- uses: logged_readings
SELECT DISTINCT seq, city, station_id,
    CASE
        WHEN city IS NULL OR station_id IS NULL THEN 'no_station'
        WHEN last_reported IS NULL THEN 'no_time'
        WHEN last_reported > polled_at + INTERVAL 5 MINUTE THEN 'future_time'
        WHEN last_reported < polled_at - INTERVAL 24 HOUR THEN 'stale_time'
        WHEN bikes IS NULL OR bikes < 0 THEN 'bad_bikes'
        WHEN capacity IS NULL OR capacity <= 0 THEN 'bad_capacity'
        WHEN bikes > capacity THEN 'over_capacity'
    END AS reason
FROM logged_readings
