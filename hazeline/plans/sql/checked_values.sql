-- uses: pollutant_jumps, stuck_sensors
SELECT * FROM pollutant_jumps JOIN stuck_sensors USING (station, pollutant, hour_ts, idx)
