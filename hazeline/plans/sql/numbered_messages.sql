-- uses: messages
WITH parsed AS (
    SELECT *, [
        try_cast(regexp_extract(
            field, '^[\pZ\t-\r\x85]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1) AS DOUBLE)
        FOR field IN [latitude, longitude, min_value, max_value, avg_value]
    ] AS numbers, [CASE WHEN isfinite(number) THEN number END FOR number IN numbers] AS finite
    FROM messages
)
SELECT * EXCLUDE (numbers, finite),
       finite[1] AS north, finite[2] AS east, finite[3] AS low, finite[4] AS high, finite[5] AS mean,
       CASE WHEN regexp_matches(event_time, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(event_time[:19] AS TIMESTAMP) END AS ts
FROM parsed
