-- uses: clock
SELECT station, ts AS last_seen, ts + INTERVAL 6 HOUR AS dark_from,
       lead(ts) OVER (PARTITION BY station ORDER BY ts) AS back_at
FROM (SELECT DISTINCT station, ts FROM clean_readings)
QUALIFY (back_at IS NULL OR back_at > dark_from) AND dark_from <= (SELECT watermark FROM clock)
