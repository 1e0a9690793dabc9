-- uses: screened_messages
WITH checked AS (
    SELECT *, coalesce(north BETWEEN -90 AND 90 AND east BETWEEN -180 AND 180, false) AS placed,
           coalesce(low > high, false) AS swapped
    FROM screened_messages WHERE reason IS NULL
)
SELECT message_id, arrived_at, names[1] AS station, names[2] AS pollutant, instants[1] AS event_time, city, state,
       CASE WHEN placed THEN north END AS latitude, CASE WHEN placed THEN east END AS longitude,
       CASE WHEN NOT swapped THEN low END AS sub_index_min, CASE WHEN NOT swapped THEN high END AS sub_index_max,
       CASE WHEN mean BETWEEN 0 AND 500 THEN mean END AS sub_index_avg,
       [flag FOR flag IN [
           CASE WHEN names[2] NOT IN ('PM2.5', 'PM10', 'NO2', 'SO2', 'CO', 'OZONE', 'NH3') THEN 'UNKNOWN_POLLUTANT' END,
           CASE WHEN regexp_full_match(coalesce(avg_value, ''), '(?i)[\pZ\t-\r\x85]*(NA)?[\pZ\t-\r\x85]*') THEN 'NA'
                WHEN mean IS NULL THEN 'UNPARSEABLE'
                WHEN sub_index_avg IS NULL THEN 'OUT_OF_INDEX_RANGE' END,
           CASE WHEN swapped THEN 'MIN_GT_MAX'
                WHEN low IS NOT NULL AND high IS NOT NULL AND (sub_index_avg < low OR sub_index_avg > high)
                THEN 'AVG_OUT_OF_RANGE' END,
           CASE WHEN NOT placed THEN 'BAD_COORDINATES' END
       ] IF flag IS NOT NULL] AS quality_flags,
       instants[2] AS ingested_at
FROM checked
