-- uses: clean_readings
SELECT *, date_trunc('hour', ts) + to_hours(unnest(range(1, 25))) AS window_end
FROM clean_readings WHERE idx IS NOT NULL
