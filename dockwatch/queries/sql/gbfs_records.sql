-- uses: typed_records
SELECT kind, * EXCLUDE (kind, layout, fetched_at) FROM typed_records WHERE layout = 'gbfs'
