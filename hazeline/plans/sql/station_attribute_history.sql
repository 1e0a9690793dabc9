-- uses: station_aqi_hourly
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY hour_ts)
            - row_number() OVER (PARTITION BY station, city, state, latitude, longitude ORDER BY hour_ts) AS island
    FROM station_aqi_hourly
)
SELECT station, (row_number() OVER versions)::INTEGER AS version_no, city, state, latitude, longitude,
       min(hour_ts) AS valid_from, lead(min(hour_ts)) OVER versions AS valid_to, count(*) AS station_hours
FROM islands GROUP BY station, city, state, latitude, longitude, island
WINDOW versions AS (PARTITION BY station ORDER BY min(hour_ts))
