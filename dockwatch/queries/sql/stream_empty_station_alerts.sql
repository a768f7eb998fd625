-- uses: overdue_readings
SELECT seq, city, station_id, CASE WHEN overdue THEN 'raised' ELSE 'cleared' END AS alert, polled_at, bikes
FROM (
    SELECT *, min(seq) FILTER (overdue) OVER (PARTITION BY city, station_id, earlier_restocks) AS raised_seq
    FROM overdue_readings
)
WHERE seq = raised_seq OR (bikes >= 3 AND raised_seq IS NOT NULL)
