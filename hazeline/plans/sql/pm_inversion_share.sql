-- uses: station_aqi_hourly
WITH last_in_hour AS (
    SELECT date_trunc('hour', hour_ts) AS clock_hour, pm25, pm10
    FROM station_aqi_hourly WHERE pm25 + pm10 IS NOT NULL
    QUALIFY hour_ts = max(hour_ts) OVER (PARTITION BY station, clock_hour)
)
SELECT clock_hour, count(*) AS stations, count(*) FILTER (pm25 > pm10) AS inverted,
       count(*) FILTER (500 IN (pm25, pm10)) AS at_cap, 100 * inverted / stations AS inverted_pct
FROM last_in_hour GROUP BY clock_hour
