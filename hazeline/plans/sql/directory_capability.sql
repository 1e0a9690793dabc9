WITH named AS (
    SELECT *, coalesce([
        s.parameter.name FOR s IN sensors IF s.parameter.name IN ('pm25', 'pm10', 'no2', 'so2', 'co', 'o3', 'nh3', 'pb')
    ], []) AS names
    FROM directory_locations
)
SELECT location_id, location_name, coordinates.latitude, coordinates.longitude, provider.name AS provider_name,
       list_sort(list_distinct(names)) AS pollutants,
       len(pollutants) >= 3 AND list_has_any(names, ['pm25', 'pm10']) AS aqi_capable,
       len(names) > len(pollutants) AS duplicate_sensors
FROM named
