-- uses: stamped_days
SELECT * FROM stamped_days WHERE updated_at = '2024-01-15 23:00:00'
