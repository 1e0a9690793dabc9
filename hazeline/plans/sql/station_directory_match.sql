-- uses: origins=located_stations, targets=placed_locations, distances
WITH near AS (SELECT origin.station, target.location_id, distance_km FROM distances WHERE distance_km < 1)
SELECT station, first(location_id ORDER BY distance_km, location_id) AS location_id, min(distance_km) AS distance_km,
       count(DISTINCT location_id) AS candidates
FROM origins LEFT JOIN near USING (station) GROUP BY station
