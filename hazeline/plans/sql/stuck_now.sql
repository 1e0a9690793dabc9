-- uses: stuck_at_last, clock
SELECT station, pollutant, idx, readings_6h, hour_ts
FROM stuck_at_last WHERE hour_ts + INTERVAL 3 HOUR > (SELECT latest_hour FROM clock) ORDER BY idx DESC, station
