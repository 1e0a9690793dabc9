-- uses: clean_readings
SELECT max(ts) AS latest_hour, max(ts) - INTERVAL 30 MINUTE AS watermark FROM clean_readings
