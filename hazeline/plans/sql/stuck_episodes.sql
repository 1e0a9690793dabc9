-- uses: stuck_sensors, station_aqi_hourly
WITH numbered AS (
    SELECT *, count(*) FILTER (NOT stuck) OVER sensor AS episode, lead(hour_ts) OVER sensor IS NULL AS is_last
    FROM stuck_sensors WINDOW sensor AS (PARTITION BY station, pollutant ORDER BY hour_ts)
)
SELECT station, pollutant, min(hour_ts) AS first_flagged, max(hour_ts) AS last_flagged, min(idx) AS frozen_idx,
       count(*) AS flagged_readings, count(*) FILTER (dominant = pollutant) AS hours_dominant,
       bool_or(is_last) AS ongoing
FROM numbered JOIN station_aqi_hourly USING (station, hour_ts)
WHERE stuck GROUP BY station, pollutant, episode
