-- uses: clean_readings
SELECT DISTINCT *, date_sub('minute', ts, feed_clock) AS minutes_behind
FROM (
    SELECT message_id, station, pollutant, ts, arrived_at,
           max(ts) OVER (ORDER BY epoch_us(arrived_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS feed_clock
    FROM clean_readings
)
WHERE ts <= feed_clock - INTERVAL 30 MINUTE
