-- uses: numbered_messages
SELECT message_id, arrived_at, station, pollutant_id AS pollutant, city, state, north AS latitude, east AS longitude,
       CASE WHEN mean BETWEEN 0 AND 500 THEN mean END AS idx, ts
FROM numbered_messages
WHERE station IS NOT NULL AND pollutant_id IS NOT NULL AND ts IS NOT NULL
