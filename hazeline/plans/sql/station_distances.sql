-- uses: origins=located_stations, targets=located_stations, distances
SELECT origin.station AS station, target.station AS other, distance_km FROM distances
