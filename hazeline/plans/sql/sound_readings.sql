-- uses: dedup_readings, checked_values
SELECT d.* REPLACE (CASE WHEN NOT (stuck OR implausible) THEN d.idx END AS idx)
FROM dedup_readings d LEFT JOIN checked_values c ON (c.station, c.pollutant, c.hour_ts) = (d.station, d.pollutant, d.ts)
