SELECT response_id, city, kind,
    CASE WHEN contains(url, '.json') THEN 'gbfs' WHEN url IS NOT NULL THEN 'paged' END AS route,
    CASE
        WHEN contains(url, '.json') THEN 'gbfs'
        WHEN dialect IN ('libelle', 'number', 'id') THEN dialect
        WHEN url IS NOT NULL THEN 'stationcode'
    END AS layout
FROM feed_responses LEFT JOIN feed_registry USING (city)
