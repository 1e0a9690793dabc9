-- The JSON reader here forgives trailing commas and bare NaN or Infinity, so these are looked for outside strings.
WITH checked AS (
    SELECT *, coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
               regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'), false) AS well_formed,
           CASE WHEN well_formed THEN payload END AS j
    FROM topic_messages
)
SELECT message_id, timezone('UTC', arrived_at) AS arrived_at,
       try_cast(j ->> '$.schema_version' AS INTEGER) AS schema_version, j ->> '$.source' AS feed_source,
       j ->> '$.ingested_at' AS ingested_at, j ->> '$.event_time' AS event_time,
       j ->> '$.raw.station' AS station, j ->> '$.raw.pollutant_id' AS pollutant_id,
       j ->> '$.raw.city' AS city, j ->> '$.raw.state' AS state,
       j ->> '$.raw.latitude' AS latitude, j ->> '$.raw.longitude' AS longitude,
       j ->> '$.raw.min_value' AS min_value, j ->> '$.raw.max_value' AS max_value,
       j ->> '$.raw.avg_value' AS avg_value, j ->> '$.raw.last_update' AS last_update,
       payload, well_formed
FROM checked
