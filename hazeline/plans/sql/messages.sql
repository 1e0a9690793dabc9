SELECT message_id, timezone('UTC', arrived_at) AS arrived_at, schema_version, feed_source, ingested_at, event_time,
       unnest(raw), NULL::VARCHAR AS payload, true AS well_formed
FROM readings_raw
