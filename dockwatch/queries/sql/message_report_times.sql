-- uses: message_elements
SELECT last_reported AS epoch_text, count(*) AS elements,
    CASE
        WHEN regexp_full_match(last_reported, '-?\d+(\.\d+)?')
            AND TRY_CAST(split_part(last_reported, '.', 1) AS BIGINT) BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(CAST(split_part(last_reported, '.', 1) AS BIGINT) * 1000000)
    END AS reported_at
FROM message_elements
GROUP BY last_reported
