-- uses: origins=placed_requests, targets=live_stations, distances
WITH best AS (SELECT origin.request_id, min_by(confidence, distance_km) AS confidence FROM distances GROUP BY ALL)
SELECT request_id, latitude, longitude, coalesce(confidence, 'not_covered') AS confidence
FROM origins LEFT JOIN best USING (request_id)
