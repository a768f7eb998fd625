-- uses: hourly_availability
SELECT city, hour_label, CAST(sum(readings) AS BIGINT) AS readings FROM hourly_availability GROUP BY ALL
