-- uses: message_report_times
SELECT message_id, pos, published_at, city, station_id, bikes, capacity, reported_at AS last_reported
FROM message_elements AS e LEFT JOIN message_report_times ON e.last_reported = epoch_text
