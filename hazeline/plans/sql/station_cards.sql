-- uses: stations_latest
WITH banded AS (
    SELECT *, [
        ['Good', 'Satisfactory', 'Moderate', 'Poor', 'Very Poor', 'Severe'][
            CASE WHEN idx <= 50 THEN 1 ELSE 1 + ceil(idx / 100)::INTEGER END]
        FOR idx IN [pm25, pm10, no2, so2, co, o3, nh3]
    ] AS bands
    FROM stations_latest
)
SELECT station, hour_ts, aqi, bands[1] AS pm25_band, bands[2] AS pm10_band, bands[3] AS no2_band, bands[4] AS so2_band,
       bands[5] AS co_band, bands[6] AS o3_band, bands[7] AS nh3_band,
       CASE meets_16h_rule WHEN true THEN 'meets (' || hours_reported || '/24)'
                           WHEN false THEN hours_reported || '/24 h' ELSE 'unknown' END AS rule_label
FROM banded
