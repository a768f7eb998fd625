-- uses: logged_hours
SELECT * FROM logged_hours
