-- uses: message_readings
SELECT * FROM message_readings
