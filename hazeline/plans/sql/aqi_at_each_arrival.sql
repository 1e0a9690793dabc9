-- uses: clean_readings=readings_at_each_arrival, station_aqi_hourly
SELECT * FROM station_aqi_hourly
