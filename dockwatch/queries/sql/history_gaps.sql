-- uses: covered_hours
SELECT *,
    date_diff('hour', gap_start, gap_end) + 1 AS missing_hours,
    date_diff('hour', gap_start, gap_end) + 1 - (
        SELECT count(*) FROM (SELECT DISTINCT city, covered FROM covered_hours) AS c
        WHERE c.city = g.city AND c.covered BETWEEN g.gap_start AND g.gap_end
    ) AS city_wide_hours
FROM (
    SELECT city, station_id, covered + INTERVAL 1 HOUR AS gap_start,
        lead(covered) OVER (PARTITION BY city, station_id ORDER BY covered) - INTERVAL 1 HOUR AS gap_end
    FROM covered_hours
) AS g
WHERE gap_start <= gap_end
