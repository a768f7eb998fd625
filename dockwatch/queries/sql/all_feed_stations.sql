-- uses: conform_paged_feeds, conform_gbfs_feeds
SELECT * FROM conform_paged_feeds UNION ALL SELECT * FROM conform_gbfs_feeds
