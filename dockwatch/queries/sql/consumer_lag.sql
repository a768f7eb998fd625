SELECT TRY(decode(message_key)) AS city, count(*) FILTER (was_read) AS consumed,
    count(*) FILTER (NOT was_read) AS pending, max(message_id) FILTER (was_read) AS consumed_id,
    max(message_id) AS newest_id,
    coalesce(max(newest - epoch_us(published_at)) FILTER (NOT was_read) // 1000000, 0) AS lag_seconds
FROM (
    SELECT *, epoch_us(published_at) < epoch_us(TIMESTAMP '2024-01-16 22:30:00') AS was_read,
        max(epoch_us(published_at)) OVER () AS newest
    FROM snapshot_messages
)
GROUP BY ALL
