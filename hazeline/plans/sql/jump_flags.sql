-- uses: pollutant_jumps
SELECT station, list_sort(list(DISTINCT pollutant)) AS flagged_pollutants
FROM pollutant_jumps WHERE implausible AND hour_ts > TIMESTAMP '2025-11-10 21:00:00' GROUP BY station
