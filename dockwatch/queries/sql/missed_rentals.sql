-- uses: report_steps
SELECT city, station_id, CAST(sum(greatest(-change, 0)) AS BIGINT) AS taken,
    CAST(coalesce(sum(step_seconds) FILTER (bikes > change), 0) AS BIGINT) AS stocked_seconds,
    CAST(sum(step_seconds) FILTER (bikes = change) AS BIGINT) AS empty_seconds,
    taken * empty_seconds / nullif(stocked_seconds, 0) AS missed_rentals
FROM report_steps
GROUP BY city, station_id
HAVING empty_seconds > 0
