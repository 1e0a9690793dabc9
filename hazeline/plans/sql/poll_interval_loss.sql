-- uses: snapshot_rows
WITH intervals AS (SELECT unnest([10, 20, 30, 60, 120]) AS interval_minutes),
delays AS (
    SELECT interval_minutes, station,
           (min(epoch_us(polled_at)) FILTER (epoch_us(polled_at) // 60000000 % interval_minutes < 10)
            - min(epoch_us(polled_at))) / 6e7 AS delay
    FROM snapshot_rows, intervals
    WHERE station IS NOT NULL AND pollutant_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY interval_minutes, station, pollutant_id, event_ts
)
SELECT interval_minutes, count(station) AS readings, count(delay) AS captured, readings - captured AS lost,
       100 * lost / nullif(readings, 0) AS lost_pct, avg(delay) AS mean_delay_minutes, max(delay) AS max_delay_minutes
FROM intervals LEFT JOIN delays USING (interval_minutes)
GROUP BY interval_minutes
