SELECT message_id, published_at AT TIME ZONE 'UTC' AS published_at,
    CASE WHEN json_type(doc -> '$.city') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.city' END AS city,
    CASE WHEN json_type(doc -> '$.stations') = 'ARRAY' THEN doc -> '$.stations[*]' END AS items
FROM (SELECT *, TRY_CAST(TRY(decode(payload)) AS JSON) AS doc FROM snapshot_messages)
