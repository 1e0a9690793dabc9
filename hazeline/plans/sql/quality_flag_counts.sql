-- uses: silver_readings
WITH totalled AS (SELECT *, count(*) OVER (PARTITION BY station, pollutant) AS all_readings FROM silver_readings)
SELECT station, pollutant, flag, count(*) AS flagged_readings, all_readings, 100 * count(*) / all_readings AS share_pct,
       min(event_time) AS first_flagged, max(event_time) AS last_flagged
FROM (SELECT *, unnest(quality_flags) AS flag FROM totalled)
GROUP BY station, pollutant, flag, all_readings
