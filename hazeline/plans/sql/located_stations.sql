-- uses: station_aqi_hourly
SELECT station, city, state, latitude, longitude, hour_ts AS located_at
FROM station_aqi_hourly WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY station)
