-- uses: decoded_log
-- Archived messages count as earlier than logged ones, whatever their arrival times.
SELECT message_id, timezone('UTC', arrived_at) - INTERVAL 20000 YEAR AS arrived_at, schema_version, feed_source,
       ingested_at, event_time, unnest(raw), NULL::VARCHAR AS payload, true AS well_formed, true AS archived
FROM readings_raw
UNION ALL BY NAME
SELECT *, false AS archived FROM decoded_log
