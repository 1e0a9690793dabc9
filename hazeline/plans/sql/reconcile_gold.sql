-- uses: station_aqi_hourly
SELECT *, gold_rows = expected_rows AS balanced, gold_rows = stations * distinct_times AS is_dense
FROM (SELECT count(*) AS messages FROM readings_raw),
     (SELECT count(*) AS usable_readings, count(DISTINCT station) AS stations, count(DISTINCT ts) AS distinct_times,
             count(DISTINCT (station, ts)) AS expected_rows FROM clean_readings),
     (SELECT count(*) AS gold_rows, count(aqi) AS gold_rows_with_aqi FROM station_aqi_hourly)
