-- uses: station_aqi_hourly
WITH rated AS (
    SELECT *, category IN ('Poor', 'Very Poor', 'Severe') AS bad,
           hour_ts > lag(hour_ts) OVER (PARTITION BY station ORDER BY hour_ts) + INTERVAL 2 HOUR AS after_gap
    FROM station_aqi_hourly WHERE aqi IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (NOT bad OR after_gap) OVER (PARTITION BY station ORDER BY hour_ts) AS spell FROM rated
)
SELECT station, min(hour_ts) AS started_at, max(hour_ts) AS ended_at, count(*) AS station_hours, max(aqi) AS peak_aqi,
       first(hour_ts ORDER BY aqi DESC, hour_ts) AS peak_at, first(dominant ORDER BY aqi DESC, hour_ts) AS peak_dominant
FROM numbered WHERE bad GROUP BY station, spell HAVING ended_at >= started_at + INTERVAL 3 HOUR
