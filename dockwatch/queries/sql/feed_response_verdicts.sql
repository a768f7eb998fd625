-- uses: screened_responses
SELECT response_id, poll_id, city, kind, route, verdict,
    CASE WHEN verdict = 'accepted' THEN CAST(len(items) AS INTEGER) END AS records
FROM screened_responses
