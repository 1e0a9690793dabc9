-- uses: directory_capability
SELECT *, 100 * with_coordinates / nullif(locations, 0) AS with_coordinates_pct,
       100 * with_last_seen / nullif(locations, 0) AS with_last_seen_pct,
       100 * aqi_capable / nullif(locations, 0) AS aqi_capable_pct,
       100 * with_duplicate_sensors / nullif(locations, 0) AS with_duplicate_sensors_pct
FROM (
    SELECT count(*) AS locations, count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL) AS with_coordinates,
           (SELECT count(*) FROM directory_locations WHERE datetime_last <> '') AS with_last_seen,
           count(*) FILTER (aqi_capable) AS aqi_capable, count(*) FILTER (duplicate_sensors) AS with_duplicate_sensors
    FROM directory_capability
)
