-- uses: window_readings, late_readings
SELECT w.station, window_end, count(DISTINCT w.ts)::INTEGER AS hours_reported,
       (count(DISTINCT w.ts) FILTER (feed_clock IS NULL OR window_end > feed_clock - INTERVAL 30 MINUTE))::INTEGER
           AS hours_on_time,
       hours_reported >= 16 AND hours_on_time < 16 AS verdict_changed
FROM window_readings w LEFT JOIN late_readings USING (message_id)
GROUP BY w.station, window_end HAVING hours_on_time < hours_reported
