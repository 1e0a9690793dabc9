-- uses: messages=archived_then_logged, silver_readings
SELECT *, NOT EXISTS (
    SELECT 1 FROM screened_messages m
    WHERE m.archived AND m.reason IS NULL
      AND m.names[1] = s.station AND m.names[2] = s.pollutant AND m.instants[1] = s.event_time
) AS inserted
FROM silver_readings s
