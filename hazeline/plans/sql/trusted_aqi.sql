-- uses: sound=aqi_from_sound_readings, station_aqi_hourly, checked_values
WITH reports AS (
    SELECT station, hour_ts, count(*) FILTER (stuck OR implausible) AS faulty FROM checked_values GROUP BY ALL
), counted AS (
    SELECT station, hour_ts, published.aqi AS published_aqi, sound.aqi, sound.dominant, sound.insufficient_reason,
           coalesce(faulty, 0)::INTEGER AS faulty_readings,
           (count(faulty) OVER (PARTITION BY station ORDER BY epoch(hour_ts) RANGE 86399 PRECEDING))::INTEGER
                AS hours_reported
    FROM station_aqi_hourly published JOIN sound USING (station, hour_ts) LEFT JOIN reports USING (station, hour_ts)
), decided AS (
    SELECT *, coalesce(insufficient_reason, CASE WHEN hours_reported < 16 THEN 'fewer than 16 of 24 hours' END)
        AS withheld_reason
    FROM counted
)
SELECT station, hour_ts, published_aqi, CASE WHEN withheld_reason IS NULL THEN aqi END AS trusted_aqi,
       CASE WHEN withheld_reason IS NULL THEN dominant END AS trusted_dominant, faulty_readings, hours_reported,
       withheld_reason
FROM decided
