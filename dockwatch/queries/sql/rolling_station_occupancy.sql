-- uses: hours_with_occupancy
SELECT city, station_id, updated_at, occupancy_rate,
    avg(occupancy_rate) OVER one_day AS rate_24h, count(occupancy_rate) OVER one_day AS samples_24h,
    avg(occupancy_rate) OVER one_week AS rate_7d, count(occupancy_rate) OVER one_week AS samples_7d
FROM hours_with_occupancy
WINDOW
    one_day AS (PARTITION BY city, station_id ORDER BY epoch_us(updated_at) RANGE 86399999999 PRECEDING),
    one_week AS (PARTITION BY city, station_id ORDER BY epoch_us(updated_at) RANGE 604799999999 PRECEDING)
