-- uses: numbered_messages
WITH typed AS (
    SELECT *,
           [regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
                FOR name IN [station, pollutant_id]] AS names,
           [
               CASE WHEN regexp_full_match(
                   moment, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?')
               THEN timezone('UTC', try_cast(
                   moment || CASE WHEN regexp_matches(moment[20:], '[Z+-]') THEN '' ELSE 'Z' END AS TIMESTAMPTZ)) END
               FOR moment IN [event_time, ingested_at]
           ] AS instants
    FROM numbered_messages
)
SELECT *, CASE WHEN NOT well_formed THEN 'bad_json'
               WHEN '' IN (coalesce(names[1], ''), coalesce(names[2], ''), coalesce(event_time, ''))
                    THEN 'missing_identity'
               WHEN instants[1] IS NULL OR instants[2] IS NULL THEN 'bad_time' END AS reason
FROM typed
