-- uses: stations_latest
SELECT * FROM stations_latest
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND hour_ts > TIMESTAMP '2025-11-10 21:00:00'
