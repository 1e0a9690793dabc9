-- uses: clean_readings
-- The time of a reading is paired with each arrival of its station-hour at which the reading was known.
SELECT r.* REPLACE ({'ts': r.ts, 'arrived_at': step.arrived_at} AS ts)
FROM clean_readings r
JOIN (SELECT DISTINCT station, ts, arrived_at FROM clean_readings) step
  ON r.station = step.station AND r.ts = step.ts AND r.arrived_at <= step.arrived_at
