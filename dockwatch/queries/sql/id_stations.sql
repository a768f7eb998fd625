-- uses: conform_paged_feeds
SELECT * FROM conform_paged_feeds
WHERE response_id IN (SELECT response_id FROM response_routes WHERE layout = 'id')
