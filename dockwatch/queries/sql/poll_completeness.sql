-- uses: typed_records
SELECT city, poll_id, responses, failed, announced, count(pos) AS received, count(DISTINCT station_id) AS stations,
    count(DISTINCT station_id) IS NOT DISTINCT FROM announced AS complete
FROM (
    SELECT city, poll_id, count(*) AS responses, count(*) FILTER (verdict <> 'accepted') AS failed,
        max(TRY_CAST(doc ->> 'total_count' AS INTEGER)) FILTER (verdict = 'accepted') AS announced
    FROM screened_responses
    WHERE route = 'paged'
    GROUP BY ALL
) LEFT JOIN typed_records USING (city, poll_id)
GROUP BY city, poll_id, responses, failed, announced
