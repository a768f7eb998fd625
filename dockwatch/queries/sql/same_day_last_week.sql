-- uses: stored_hours
SELECT * FROM stored_hours WHERE updated_at >= '2024-01-10' AND updated_at < '2024-01-10 23:00:00'
