-- uses: stuck_sensors, clock
SELECT * FROM stuck_sensors WHERE hour_ts <= (SELECT watermark FROM clock)
