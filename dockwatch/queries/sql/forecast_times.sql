-- uses: forecast_elements
SELECT datetime, count(*) AS elements,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)')
        THEN TRY_CAST(datetime AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
    END AS forecast_at
FROM forecast_elements
GROUP BY datetime
