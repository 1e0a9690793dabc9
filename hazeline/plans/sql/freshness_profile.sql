-- uses: snapshot_rows
SELECT poll_id, count(age) AS dated_records, count(*) - count(age) AS unparseable,
       min(age) / 3600e6 AS newest_hours,
       (list(age ORDER BY age) FILTER (age IS NOT NULL))[count(age) // 2 + 1] / 3600e6 AS median_hours,
       max(age) / 86400e6 AS oldest_days
FROM (SELECT poll_id, epoch_us(polled_at) - epoch_us(event_ts) AS age FROM snapshot_rows)
GROUP BY poll_id
