-- uses: message_documents
SELECT message_id, pos, published_at, city,
    CASE WHEN json_type(station_id) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN station_id ->> '$' END
        AS station_id,
    CASE WHEN json_type(station_name) IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN station_name ->> '$' END
        AS station_name,
    CASE WHEN json_type(lat) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(lat AS DOUBLE) END AS lat,
    CASE WHEN json_type(lon) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(lon AS DOUBLE) END AS lon,
    CASE WHEN json_type(capacity) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(capacity ->> '$' AS INTEGER) END
        AS capacity,
    CASE WHEN json_type(bikes) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(bikes ->> '$' AS INTEGER) END AS bikes,
    CASE WHEN json_type(docks) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(docks ->> '$' AS INTEGER) END AS docks,
    CASE WHEN json_type(is_installed) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(is_installed ->> '$' AS INTEGER) END
        AS is_installed,
    CASE WHEN json_type(is_renting) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(is_renting ->> '$' AS INTEGER) END
        AS is_renting,
    CASE WHEN json_type(is_returning) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(is_returning ->> '$' AS INTEGER) END
        AS is_returning,
    CASE WHEN json_type(last_reported) IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN last_reported ->> '$' END
        AS last_reported
FROM (
    SELECT *,
        item -> 'station_id' AS station_id, item -> 'name' AS station_name, item -> 'lat' AS lat,
        item -> 'lon' AS lon, item -> 'capacity' AS capacity, item -> 'num_bikes_available' AS bikes,
        item -> 'num_docks_available' AS docks, item -> 'is_installed' AS is_installed,
        item -> 'is_renting' AS is_renting, item -> 'is_returning' AS is_returning,
        item -> 'last_reported' AS last_reported
    FROM (
        SELECT message_id, published_at, city,
            CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
        FROM message_documents
    )
)
