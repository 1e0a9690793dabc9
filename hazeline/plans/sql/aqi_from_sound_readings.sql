-- uses: clean_readings=sound_readings, station_aqi_hourly
SELECT * FROM station_aqi_hourly
