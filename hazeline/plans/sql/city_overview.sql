-- uses: latest_hours
SELECT city, count(*) AS stations, count(aqi) AS stations_with_aqi,
       first(station ORDER BY aqi DESC NULLS LAST, station) AS headline_station,
       first(aqi ORDER BY aqi DESC NULLS LAST, station) AS headline_aqi,
       first(category ORDER BY aqi DESC NULLS LAST, station) AS headline_category,
       min(latitude) FILTER (longitude IS NOT NULL) AS min_latitude,
       max(latitude) FILTER (longitude IS NOT NULL) AS max_latitude,
       min(longitude) FILTER (latitude IS NOT NULL) AS min_longitude,
       max(longitude) FILTER (latitude IS NOT NULL) AS max_longitude
FROM latest_hours WHERE city <> '' GROUP BY city ORDER BY city
