-- uses: past_cases, rule_choices
SELECT *,
    train_mae IS NOT NULL AND row_number() OVER (ORDER BY round(train_mae, 9), threshold, factor_percent) = 1 AS chosen
FROM (
    SELECT threshold, factor_percent, avg(miss) FILTER (updated_at < '2024-01-10') AS train_mae,
        avg(miss) FILTER (updated_at >= '2024-01-10') AS test_mae
    FROM (
        SELECT *, abs(baseline * CASE WHEN proba_rain < threshold THEN factor_percent / 100 ELSE 1 END - bikes) AS miss
        FROM rule_choices LEFT JOIN past_cases ON true
    )
    GROUP BY ALL
)
