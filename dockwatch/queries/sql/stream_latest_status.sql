-- uses: latest_status
SELECT * FROM latest_status
