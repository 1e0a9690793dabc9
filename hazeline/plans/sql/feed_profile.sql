-- uses: snapshot_rows
SELECT poll_id, count(*) AS record_count, count(DISTINCT [station, city]) AS stations,
       count(*) FILTER (latitude <> '' AND longitude <> '') AS with_coordinates,
       count(*) FILTER (regexp_full_match(coalesce(avg_value, ''), '(?i)[\pZ\t-\r\x85]*(NA|NONE)?[\pZ\t-\r\x85]*'))
           AS na_records,
       100 * na_records / record_count AS na_pct
FROM snapshot_rows GROUP BY poll_id
