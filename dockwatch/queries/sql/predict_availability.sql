-- uses: rain_adjusted_baselines
SELECT * EXCLUDE (baseline) FROM rain_adjusted_baselines
