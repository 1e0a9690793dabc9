-- uses: station_aqi_hourly
SELECT *, 100 * station_hours / sum(station_hours) OVER (PARTITION BY local_day) AS share_pct
FROM (
    SELECT (hour_ts + INTERVAL 330 MINUTE)::DATE AS local_day, coalesce(insufficient_reason, 'valid') AS verdict,
           count(*) AS station_hours, count(DISTINCT station) AS stations,
           count(greatest(pm25, pm10, no2, so2, co, o3, nh3)) AS naive_numbers
    FROM station_aqi_hourly GROUP BY ALL
)
