-- uses: silver=aqi_from_silver, gold=station_aqi_hourly
SELECT station, hour_ts,
       CASE WHEN silver.pollutants_reporting IS NULL THEN 'gold_only'
            WHEN gold.pollutants_reporting IS NULL THEN 'silver_only'
            WHEN gold.aqi IS DISTINCT FROM silver.aqi THEN 'aqi_differs' END AS difference,
       gold.aqi AS gold_aqi, silver.aqi AS silver_aqi
FROM gold FULL JOIN silver USING (station, hour_ts) WHERE difference IS NOT NULL
