-- uses: paged_report_times
SELECT city, station_id, bikes,
    CASE layout WHEN 'libelle' THEN capacity + bikes ELSE capacity END AS capacity,
    CASE layout WHEN 'id' THEN time_text ELSE true_epoch END AS epoch_text
FROM typed_records JOIN paged_report_times USING (response_id, pos)
