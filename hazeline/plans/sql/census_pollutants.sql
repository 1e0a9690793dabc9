-- uses: directory_capability
SELECT pollutant, (SELECT count(*) FROM directory_capability WHERE list_contains(pollutants, pollutant)) AS locations
FROM (SELECT unnest(['co', 'nh3', 'no2', 'o3', 'pb', 'pm10', 'pm25', 'so2']) AS pollutant)
