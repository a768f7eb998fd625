SELECT threshold, CAST(unnest(range(50, 130, 10)) AS INTEGER) AS factor_percent
FROM (SELECT CAST(unnest(range(10, 100, 10)) AS INTEGER) AS threshold)
