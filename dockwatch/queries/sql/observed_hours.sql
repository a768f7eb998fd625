-- uses: stored_hours
SELECT * FROM stored_hours WHERE updated_at = date_trunc('hour', updated_at) AND bikes IS NOT NULL
