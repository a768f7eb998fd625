-- uses: status_matches
SELECT * EXCLUDE (matched) FROM status_matches WHERE matched
