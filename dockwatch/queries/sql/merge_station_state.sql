-- uses: latest_status
SELECT city, station_id, updated_at, bikes, capacity,
    CASE
        WHEN NOT is_new THEN 'kept'
        WHEN count(*) OVER (PARTITION BY city, station_id) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM (
    SELECT *, true AS is_new FROM latest_status
    UNION ALL
    SELECT city, station_id, updated_at AT TIME ZONE 'UTC', bikes, capacity, false FROM station_state
)
QUALIFY row_number() OVER (PARTITION BY city, station_id ORDER BY updated_at DESC NULLS LAST, is_new DESC) = 1
