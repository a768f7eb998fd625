-- uses: response_routes
SELECT *,
    CASE
        WHEN route IS NULL THEN 'unknown_city'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN route = 'paged' AND kind = 'page' AND json_type(doc -> '$.total_count') IN ('BIGINT', 'UBIGINT')
            AND json_type(doc -> '$.results') = 'ARRAY' THEN 'accepted'
        WHEN route = 'gbfs' AND kind IN ('information', 'status')
            AND json_type(doc -> '$.data.stations') = 'ARRAY' THEN 'accepted'
        ELSE 'no_data'
    END AS verdict,
    CASE route WHEN 'paged' THEN doc -> '$.results[*]' ELSE doc -> '$.data.stations[*]' END AS items
FROM (
    SELECT response_routes.*, poll_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, TRY_CAST(body AS JSON) AS doc
    FROM feed_responses JOIN response_routes USING (response_id)
)
