SELECT message_id, published_at AT TIME ZONE 'UTC' AS published_at, decode(message_key) AS message_key,
    CAST(octet_length(payload) AS INTEGER) AS payload_bytes
FROM snapshot_messages
