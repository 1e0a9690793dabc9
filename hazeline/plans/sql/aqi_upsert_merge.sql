-- uses: messages=archived_then_logged, station_aqi_hourly
WITH outcomes AS (
    SELECT station, ts AS hour_ts,
           CASE WHEN bool_and(archived) THEN 'kept' WHEN bool_or(archived) THEN 'updated' ELSE 'inserted' END AS outcome
    FROM numbered_messages WHERE pollutant_id IS NOT NULL GROUP BY station, ts
)
SELECT * FROM station_aqi_hourly JOIN outcomes USING (station, hour_ts)
