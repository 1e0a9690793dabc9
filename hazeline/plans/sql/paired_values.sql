-- uses: station_directory_match, sensor_values
-- A sub-index is the sum of the index points of each segment, times the share of the segment that is filled.
WITH measured AS (
    SELECT location_id, timezone('UTC', measured_at) AS hour_ts, max(concentration) AS amount,
           CASE parameter_name WHEN 'pm25' THEN 'PM2.5' ELSE 'PM10' END AS pollutant,
           CASE parameter_name WHEN 'pm25' THEN [0, 30, 60, 90, 120, 250, 380]
                ELSE [0, 50, 100, 250, 350, 430, 510] END AS marks
    FROM directory_measurements
    WHERE parameter_name IN ('pm25', 'pm10') AND units = 'ug/m3' AND concentration BETWEEN 0 AND 2000
    GROUP BY location_id, measured_at, parameter_name
)
SELECT station, pollutant, idx, list_sum([
    [50, 50, 100, 100, 100, 100][i] * least(greatest((amount - marks[i]) / (marks[i + 1] - marks[i]), 0), 1)
    FOR i IN range(1, 7)
]) AS other_idx
FROM sensor_values JOIN station_directory_match USING (station) JOIN measured USING (location_id, pollutant, hour_ts)
