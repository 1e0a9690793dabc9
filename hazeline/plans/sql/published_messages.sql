-- uses: feed_publish_stream
SELECT 0 AS message_id, ingested_at AS arrived_at, * FROM feed_publish_stream
