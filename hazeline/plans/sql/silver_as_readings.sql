-- uses: silver_readings
SELECT station, pollutant, city, state, latitude, longitude, sub_index_avg AS idx, event_time AS ts FROM silver_readings
