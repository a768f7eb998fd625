-- uses: message_elements
SELECT city, field_name, elements, elements - present AS missing, (elements - present) / elements AS missing_share
FROM (
    SELECT city, count(*) AS elements, count(station_id) AS station_id, count(station_name) AS name,
        count(lat) AS lat, count(lon) AS lon, count(capacity) AS capacity, count(bikes) AS num_bikes_available,
        count(docks) AS num_docks_available, count(is_installed) AS is_installed, count(is_renting) AS is_renting,
        count(is_returning) AS is_returning, count(last_reported) AS last_reported
    FROM message_elements
    WHERE city IS NOT NULL
    GROUP BY city
) UNPIVOT (present FOR field_name IN (COLUMNS(* EXCLUDE (city, elements))))
