-- uses: response_items
SELECT city, kind, field_name,
    CASE
        WHEN type_name IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type_name = 'VARCHAR' THEN 'string'
        ELSE lower(type_name)
    END AS json_type,
    count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT *, json_type(item, '/' || field_name) AS type_name
    FROM (SELECT *, unnest(list_distinct(json_keys(item))) AS field_name FROM response_items)
)
GROUP BY ALL
