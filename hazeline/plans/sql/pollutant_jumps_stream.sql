-- uses: pollutant_jumps, clock
SELECT station, pollutant, hour_ts, idx, CASE WHEN remembered THEN prev_idx END AS prev_idx,
       CASE WHEN remembered THEN prev_hour_ts END AS prev_hour_ts, CASE WHEN remembered THEN jump END AS jump,
       implausible
FROM (SELECT *, prev_hour_ts >= hour_ts - INTERVAL 48 HOUR AS remembered FROM pollutant_jumps)
WHERE hour_ts <= (SELECT watermark FROM clock)
