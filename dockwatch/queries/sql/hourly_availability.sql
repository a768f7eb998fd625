-- uses: logged_hours
SELECT city, station_id, strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS hour_label, readings, bikes, capacity
FROM logged_hours
