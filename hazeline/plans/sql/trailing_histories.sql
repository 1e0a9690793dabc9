-- uses: sensor_values
SELECT *, (count(*) OVER recent)::INTEGER AS readings_6h,
       count(*) OVER recent >= 5 AND count(DISTINCT idx) OVER recent = 1 AS flat
FROM sensor_values
WINDOW recent AS (PARTITION BY station, pollutant ORDER BY epoch(hour_ts) RANGE 21600 PRECEDING)
