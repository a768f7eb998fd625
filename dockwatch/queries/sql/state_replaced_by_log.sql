-- uses: rebuilt_state
SELECT * FROM rebuilt_state
