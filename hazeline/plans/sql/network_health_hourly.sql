-- uses: station_aqi_hourly, checked_values
WITH reports AS (
    SELECT station, date_trunc('hour', hour_ts) + INTERVAL 1 HOUR AS by_end, count(aqi) > 0 AS valid
    FROM station_aqi_hourly GROUP BY ALL
), stations AS (
    SELECT hour_end, count(DISTINCT station) AS stations_known, count(*) FILTER (by_end = hour_end) AS reporting,
           count(*) FILTER (by_end = hour_end AND valid) AS with_valid_aqi,
           stations_known - count(DISTINCT station) FILTER (by_end > hour_end - INTERVAL 6 HOUR) AS dark_stations
    FROM (SELECT DISTINCT by_end AS hour_end FROM reports) JOIN reports ON by_end <= hour_end
    GROUP BY hour_end
), sensors AS (
    SELECT date_trunc('hour', hour_ts) + INTERVAL 1 HOUR AS hour_end,
           count(DISTINCT [station, pollutant]) FILTER (stuck) AS frozen, count(*) FILTER (implausible) AS jumping
    FROM checked_values GROUP BY ALL
)
SELECT stations.*, coalesce(frozen, 0) AS stuck_sensors, coalesce(jumping, 0) AS implausible_jumps
FROM stations LEFT JOIN sensors USING (hour_end)
