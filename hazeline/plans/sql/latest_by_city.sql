-- uses: stations_latest
SELECT * FROM stations_latest WHERE city ILIKE '%VELM_ra' ORDER BY aqi DESC NULLS LAST, station
