-- uses: trailing_histories
SELECT pollutant, floor_idx, count(*) AS flat_readings, count(*) FILTER (idx < floor_idx) AS below_floor,
       100 * below_floor / flat_readings AS below_pct,
       count(DISTINCT station) FILTER (idx >= floor_idx) AS stations_flagged
FROM (SELECT *, unnest([10, 20, 30, 50]) AS floor_idx FROM trailing_histories WHERE flat)
GROUP BY pollutant, floor_idx
