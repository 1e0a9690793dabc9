WITH records AS (
    SELECT page_id, poll_id, timezone('UTC', polled_at) AS polled_at, page_offset,
           unnest(range(len(records)))::INTEGER AS record_no, unnest(records) AS r
    FROM feed_pages
    WHERE poll_id NOT IN (SELECT poll_id FROM feed_pages WHERE records IS NULL)
)
SELECT page_id, record_no, poll_id, polled_at, page_offset,
       r.station, r.pollutant_id, r.city, r.state, r.latitude, r.longitude,
       r.min_value, r.max_value, r.avg_value, r.last_update,
       CASE WHEN regexp_full_match(r.last_update, '\d\d-\d\d-\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_strptime(r.last_update, '%d-%m-%Y %H:%M:%S') - INTERVAL 330 MINUTE END AS event_ts
FROM records
