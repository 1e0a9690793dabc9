-- uses: station_aqi_hourly
SELECT station, hour_ts, latitude, longitude, aqi, category,
       least(lead(hour_ts) OVER (PARTITION BY station ORDER BY hour_ts), hour_ts + INTERVAL 3 HOUR) AS outdated_at
FROM station_aqi_hourly QUALIFY abs(latitude) <= 90 AND abs(longitude) <= 180
