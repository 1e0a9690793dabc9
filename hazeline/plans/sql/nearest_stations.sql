-- uses: origins=placed_requests, targets=live_stations, distances
SELECT origin.request_id,
       (row_number() OVER (PARTITION BY origin.request_id ORDER BY distance_km, target.station))::INTEGER AS nearness,
       target.station, distance_km, confidence,
       CASE confidence WHEN 'representative' THEN 'The monitor is closer than 5 km and measures the air at this place.'
                       WHEN 'indicative' THEN 'The monitor is closer than 25 km; the air at this place may differ.'
                       ELSE 'At 25 km or more, the monitor says little about the air at this place.'
                            END AS confidence_note,
       target.city, target.hour_ts, target.aqi, target.category, target.dominant, target.insufficient_reason,
       target.meets_16h_rule, target.flagged_pollutants
FROM distances WHERE coalesce(origin.max_results, 3) BETWEEN 1 AND 10
QUALIFY nearness <= coalesce(origin.max_results, 3)
