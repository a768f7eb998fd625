-- uses: stored_hours
SELECT *, bikes / nullif(capacity, 0) AS occupancy_rate FROM stored_hours
