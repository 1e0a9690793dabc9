-- uses: first_sightings
SELECT coalesce(station, '') AS msg_key, 1 AS schema_version, 'feed.example' AS feed_source, polled_at AS ingested_at,
       strftime(event_ts, '%Y-%m-%dT%H:%M:%S+00:00') AS event_time,
       station, pollutant_id, city, state, latitude, longitude, min_value, max_value, avg_value, last_update
FROM first_sightings
