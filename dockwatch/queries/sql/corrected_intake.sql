-- uses: corrected_pages, conform_gbfs_feeds
SELECT city, station_id, bikes, capacity,
    CASE
        WHEN regexp_full_match(epoch_text, '-?\d+(\.\d+)?')
            AND TRY_CAST(split_part(epoch_text, '.', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(CAST(split_part(epoch_text, '.', 1) AS BIGINT) * 1000000)
    END AS last_reported
FROM (
    SELECT * FROM corrected_pages
    UNION ALL
    SELECT city, station_id, bikes, capacity, last_reported FROM conform_gbfs_feeds
)
