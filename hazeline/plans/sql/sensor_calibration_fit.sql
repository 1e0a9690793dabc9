-- uses: paired_values
WITH fitted AS (
    SELECT station, pollutant, regr_slope(other_idx, idx) AS slope, regr_intercept(other_idx, idx) AS intercept
    FROM paired_values GROUP BY ALL HAVING count(*) >= 24 AND count(DISTINCT idx) >= 2
)
SELECT station, pollutant, count(*) AS pairs, slope, intercept, sqrt(avg((other_idx - idx) ^ 2)) AS rmse_before,
       sqrt(avg((other_idx - intercept - slope * idx) ^ 2)) AS rmse_after
FROM paired_values JOIN fitted USING (station, pollutant) GROUP BY station, pollutant, slope, intercept
