-- uses: message_elements
SELECT city, last_alive, back_at, CAST(floor(epoch(coalesce(back_at, newest) - last_alive)) AS BIGINT) AS gap_seconds
FROM (
    SELECT city, published_at AS last_alive,
        lead(published_at) OVER (PARTITION BY city ORDER BY published_at) AS back_at,
        (SELECT max(m.published_at) AT TIME ZONE 'UTC' FROM snapshot_messages AS m) AS newest
    FROM (SELECT DISTINCT city, published_at FROM message_elements WHERE city IS NOT NULL)
)
WHERE epoch(coalesce(back_at, newest) - last_alive) > 300
