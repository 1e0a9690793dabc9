-- uses: messages=decoded_log, silver_readings
SELECT * FROM silver_readings
