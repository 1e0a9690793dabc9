-- uses: station_aqi_hourly, completeness_24h_stream, pollutant_jumps_stream, stuck_sensors_stream
SELECT 'station_aqi_hourly' AS table_name, count(*) AS row_count, count(DISTINCT station) AS stations,
       max(hour_ts) AS latest_ts, count(*) FILTER (aqi IS NULL) AS flagged_rows
FROM station_aqi_hourly
UNION ALL
SELECT 'station_completeness_24h', count(*), count(DISTINCT station), max(window_end),
       count(*) FILTER (NOT meets_16h_rule)
FROM completeness_24h_stream
UNION ALL
SELECT 'station_pollutant_jumps', count(*), count(DISTINCT station), max(hour_ts), count(*) FILTER (implausible)
FROM pollutant_jumps_stream
UNION ALL
SELECT 'station_pollutant_stuck', count(*), count(DISTINCT station), max(hour_ts), count(*) FILTER (stuck)
FROM stuck_sensors_stream
