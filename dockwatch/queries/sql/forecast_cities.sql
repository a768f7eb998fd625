-- uses: forecast_elements
SELECT insee, * EXCLUDE (insee),
    (SELECT city FROM city_codes AS c WHERE c.insee = e.insee ORDER BY list_pos, city LIMIT 1) AS city
FROM forecast_elements AS e
