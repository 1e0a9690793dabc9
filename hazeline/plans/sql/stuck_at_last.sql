-- uses: stuck_sensors
SELECT * FROM stuck_sensors QUALIFY stuck AND hour_ts = max(hour_ts) OVER (PARTITION BY station, pollutant)
