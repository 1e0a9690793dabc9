-- uses: dedup_readings
SELECT station, pollutant, ts AS hour_ts, idx FROM dedup_readings WHERE idx IS NOT NULL
