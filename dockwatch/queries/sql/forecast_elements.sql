SELECT response_id, pos, run_at AT TIME ZONE 'UTC' AS run_at,
    CASE WHEN json_type(code) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN code ->> '$' END AS insee,
    CASE WHEN json_type(moment) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN moment ->> '$' END AS datetime,
    CASE WHEN json_type(chance) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(chance ->> '$' AS INTEGER) END
        AS proba_rain
FROM (
    SELECT *, item -> 'insee' AS code, item -> 'datetime' AS moment, item -> 'probarain' AS chance
    FROM (
        SELECT response_id, run_at, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
        FROM (SELECT *, TRY_CAST(body AS JSON) -> '$.forecast[*]' AS items FROM forecast_responses)
    )
)
