-- uses: typed_records, published_polls
SELECT city, station_id, problem, count(*) AS polls, min(poll_id) AS first_poll, max(poll_id) AS last_poll
FROM (
    SELECT city, poll_id, station_id,
        CASE min(kind) WHEN 'status' THEN 'no_information' ELSE 'no_status' END AS problem
    FROM typed_records JOIN published_polls USING (city, poll_id)
    WHERE layout = 'gbfs' AND station_id IS NOT NULL
    GROUP BY city, poll_id, station_id
    HAVING count(DISTINCT kind) = 1
)
GROUP BY ALL
