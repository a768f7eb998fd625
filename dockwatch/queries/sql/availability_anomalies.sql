-- uses: observed_hours
SELECT *, (bikes - usual_bikes) / spread AS z_score
FROM (
    SELECT city, station_id, updated_at, bikes,
        avg(bikes) OVER alike AS usual_bikes, stddev_samp(bikes) OVER alike AS spread, count(*) OVER alike AS peers
    FROM observed_hours
    WINDOW alike AS (PARTITION BY city, station_id, hour(updated_at), isodow(updated_at) > 5)
)
WHERE peers >= 10 AND spread > 0.01 AND abs(z_score) > 3
