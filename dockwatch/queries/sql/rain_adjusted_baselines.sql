-- uses: baselines_with_weather
SELECT *, CASE WHEN proba_rain < 50 THEN baseline / 2 ELSE baseline END AS prediction FROM baselines_with_weather
