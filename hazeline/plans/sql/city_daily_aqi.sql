-- uses: station_aqi_hourly
WITH weighted AS (
    SELECT *, (hour_ts + INTERVAL 330 MINUTE)::DATE AS local_day,
           1 / count(*) OVER (PARTITION BY state, city, local_day, station) AS weight
    FROM station_aqi_hourly WHERE aqi IS NOT NULL AND city <> ''
)
SELECT state, city, local_day, count(DISTINCT station) AS stations, count(*) AS station_hours,
       fsum(aqi * weight) / stations AS mean_aqi, max(aqi) AS peak_aqi,
       first(station ORDER BY aqi DESC, hour_ts, station) AS peak_station,
       first(hour_ts ORDER BY aqi DESC, hour_ts) AS peak_at
FROM weighted GROUP BY state, city, local_day
