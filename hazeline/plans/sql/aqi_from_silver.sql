-- uses: clean_readings=silver_as_readings, station_aqi_hourly
SELECT * FROM station_aqi_hourly
