-- uses: clean_readings
SELECT station, pollutant, ts, count(DISTINCT message_id) AS messages,
       first(idx ORDER BY arrived_at, message_id) AS first_idx, last(idx ORDER BY arrived_at, message_id) AS last_idx,
       max(idx) AS max_idx, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM clean_readings GROUP BY station, pollutant, ts HAVING count(DISTINCT [idx]) > 1
