-- uses: clean_readings
SELECT * FROM clean_readings
QUALIFY row_number() OVER (PARTITION BY station, pollutant, ts ORDER BY arrived_at, message_id) = 1
