-- uses: requested_periods, station_aqi_hourly
SELECT request_id, station, hour_ts, aqi, category, dominant, pollutants_reporting, insufficient_reason,
       pm25, pm10, no2, so2, co, o3, nh3
FROM requested_periods JOIN station_aqi_hourly USING (station)
WHERE endpoint = 'history' AND hour_ts > period_start AND hour_ts <= period_end
