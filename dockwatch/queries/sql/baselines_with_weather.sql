-- uses: station_baseline, current_weather
SELECT city, station_id, forecast_at, proba_rain, baseline FROM station_baseline JOIN current_weather USING (city)
