-- uses: screened_responses
SELECT city, kind,
    count(*) FILTER (verdict = 'accepted') AS accepted, count(*) FILTER (verdict <> 'accepted') AS rejected
FROM screened_responses
GROUP BY ALL
