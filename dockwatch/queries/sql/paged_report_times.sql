-- uses: typed_records
SELECT response_id, pos, last_reported AS time_text,
    CASE WHEN regexp_full_match(last_reported, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d.{6}')
        THEN CAST(epoch(try_strptime(last_reported[:19], '%Y-%m-%dT%H:%M:%S')) AS BIGINT) || '.0'
    END AS wall_clock_epoch,
    CASE WHEN regexp_full_match(last_reported, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
        THEN CAST(epoch(TRY_CAST(last_reported AS TIMESTAMPTZ)) AS BIGINT) || '.0'
    END AS true_epoch
FROM typed_records
WHERE kind = 'page'
