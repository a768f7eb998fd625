-- uses: logged_readings
SELECT * FROM logged_readings WHERE city IS NOT NULL AND station_id IS NOT NULL
