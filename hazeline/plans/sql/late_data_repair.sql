-- uses: stored=checked_values, repaired=checked_values_with_log
SELECT r.*, CASE WHEN s.station IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
FROM (SELECT * FROM repaired EXCEPT SELECT * FROM stored) r
LEFT JOIN stored s ON (s.station, s.pollutant, s.hour_ts) = (r.station, r.pollutant, r.hour_ts)
