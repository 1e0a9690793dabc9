-- uses: snapshot_rows, first_sightings
SELECT *, fetched - published AS skipped
FROM (
    SELECT poll_id, timezone('UTC', min(polled_at)) AS polled_at, count(*) AS page_count,
           bool_or(records IS NULL) AS failed,
           (SELECT count(*) FROM snapshot_rows r WHERE r.poll_id = p.poll_id) AS fetched,
           (SELECT count(*) FROM first_sightings s WHERE s.poll_id = p.poll_id) AS published
    FROM feed_pages p GROUP BY poll_id
)
