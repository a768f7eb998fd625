-- uses: daily_rosters
SELECT city, report_day, station_id,
    CASE WHEN list_contains(ids, station_id) THEN 'appeared' ELSE 'vanished' END AS movement, len(ids) AS roster_size
FROM (
    SELECT later.*, earlier.ids AS ids_before, unnest(list_concat(later.ids, earlier.ids)) AS station_id
    FROM daily_rosters AS later
    JOIN daily_rosters AS earlier ON earlier.city = later.city AND earlier.report_day = later.report_day - 1
)
WHERE list_contains(ids, station_id) <> list_contains(ids_before, station_id)
