-- uses: station_aqi_hourly
SELECT * FROM station_aqi_hourly QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY station)
