-- uses: messages=decoded_log, silver_readings, gold_table_status
SELECT * FROM gold_table_status
UNION ALL
SELECT 'readings', count(*), count(DISTINCT station), max(event_time), count(*) FILTER (len(quality_flags) > 0)
FROM silver_readings
