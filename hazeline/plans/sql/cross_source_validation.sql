-- uses: paired_values
SELECT station, pollutant, count(*) AS pairs, avg(idx) AS mean_feed_idx, avg(other_idx) AS mean_other_idx,
       avg(abs(idx - other_idx)) AS mean_abs_difference
FROM paired_values GROUP BY ALL
