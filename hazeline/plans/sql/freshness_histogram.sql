-- uses: snapshot_rows
WITH banded AS (
    SELECT poll_id, (epoch_us(polled_at) - epoch_us(event_ts)) / 3600e6 AS age,
           CASE WHEN age < 2 THEN '<2h' WHEN age < 6 THEN '2-6h' WHEN age < 24 THEN '6-24h'
                WHEN age < 168 THEN '1-7d' ELSE '>7d' END AS own_band,
           unnest(['<2h', '2-6h', '6-24h', '1-7d', '>7d']) AS age_band
    FROM snapshot_rows WHERE event_ts IS NOT NULL
)
SELECT poll_id, age_band, count(*) FILTER (own_band = age_band) AS record_count,
       100 * record_count / count(*) AS share_pct
FROM banded GROUP BY poll_id, age_band
