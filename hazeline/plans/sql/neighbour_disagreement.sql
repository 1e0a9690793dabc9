-- uses: station_distances, station_aqi_hourly
WITH nearby AS (
    SELECT station, other FROM station_distances WHERE distance_km < 25 AND station <> other
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY distance_km, other) <= 5
)
SELECT h.station, h.hour_ts, h.pm25, count(*)::INTEGER AS neighbours, median(o.pm25) AS neighbour_median,
       neighbours >= 3 AND abs(h.pm25 - neighbour_median) > 150 AS suspect
FROM station_aqi_hourly h JOIN nearby USING (station)
JOIN station_aqi_hourly o ON o.station = nearby.other AND o.hour_ts = h.hour_ts
WHERE h.pm25 IS NOT NULL AND o.pm25 IS NOT NULL GROUP BY h.station, h.hour_ts, h.pm25
