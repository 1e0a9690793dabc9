-- uses: clean_readings
WITH hours AS (
    SELECT station, ts AS hour_ts, max(COLUMNS(['city', 'state', 'latitude', 'longitude'])),
           max(idx) FILTER (pollutant = 'PM2.5') AS pm25, max(idx) FILTER (pollutant = 'PM10') AS pm10,
           max(idx) FILTER (pollutant = 'NO2') AS no2, max(idx) FILTER (pollutant = 'SO2') AS so2,
           max(idx) FILTER (pollutant = 'CO') AS co, max(idx) FILTER (pollutant = 'OZONE') AS o3,
           max(idx) FILTER (pollutant = 'NH3') AS nh3,
           (count(DISTINCT pollutant) FILTER (idx IS NOT NULL))::INTEGER AS pollutants_reporting
    FROM clean_readings GROUP BY station, ts
), rated AS (
    SELECT *, [pm25, pm10, o3, no2, so2, co, nh3] AS contenders,
           CASE WHEN pollutants_reporting < 3 THEN 'fewer than 3 pollutants'
                WHEN coalesce(pm25, pm10) IS NULL THEN 'neither PM2.5 nor PM10 available' END AS reason,
           CASE WHEN reason IS NULL THEN list_max(contenders) END AS top
    FROM hours
)
SELECT * EXCLUDE (contenders, reason, top), floor(top)::INTEGER AS aqi,
       CASE WHEN reason IS NULL
            THEN ['PM2.5', 'PM10', 'OZONE', 'NO2', 'SO2', 'CO', 'NH3'][list_position(contenders, top)] END AS dominant,
       ['Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe'][
           CASE WHEN top <= 50 THEN 1 ELSE 1 + ceil(top / 100)::INTEGER END] AS category,
       reason AS insufficient_reason
FROM rated
