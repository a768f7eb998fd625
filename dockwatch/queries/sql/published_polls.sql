-- uses: screened_responses
SELECT city, poll_id, max(fetched_at) AS published_at
FROM screened_responses
WHERE verdict = 'accepted'
GROUP BY city, poll_id, route
HAVING route = 'paged' OR count(DISTINCT kind) = 2
