-- uses: station_aqi_hourly, clock
WITH aged AS (SELECT latest_hour, (epoch(TIMESTAMP '2025-11-11 00:00:00') - epoch(latest_hour)) / 60 AS age FROM clock)
SELECT latest_hour, round_even(age, 0)::BIGINT AS age_minutes,
       CASE WHEN age < 120 THEN 'fresh' WHEN age >= 120 THEN 'stale' ELSE 'unknown' END AS status,
       count(station) AS stations, count(aqi) AS stations_with_aqi
FROM aged LEFT JOIN station_aqi_hourly ON hour_ts = latest_hour
GROUP BY latest_hour, age
