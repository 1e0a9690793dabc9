-- uses: pollutant_jumps, clock
SELECT station, pollutant, hour_ts, prev_idx, idx, jump
FROM pollutant_jumps WHERE implausible AND hour_ts + INTERVAL 24 HOUR > (SELECT latest_hour FROM clock)
ORDER BY abs(jump) DESC
