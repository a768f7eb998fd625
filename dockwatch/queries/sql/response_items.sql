-- uses: screened_responses
SELECT response_id, poll_id, city, kind, layout, fetched_at,
    CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS pos, unnest(items) AS item
FROM screened_responses
WHERE verdict = 'accepted'
