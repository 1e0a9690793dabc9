-- uses: station_distances
WITH RECURSIVE links AS (
    SELECT station, other FROM station_distances WHERE distance_km < 10
), reachable AS (
    SELECT * FROM links
    UNION
    SELECT r.station, l.other FROM reachable r JOIN links l ON l.station = r.other
)
SELECT station, min(other) AS cluster_name, count(*) AS cluster_size,
       (SELECT count(*) - 1 FROM links l WHERE l.station = r.station) AS links
FROM reachable r GROUP BY station
