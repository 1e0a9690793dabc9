-- uses: snapshot_rows
WITH slotted AS (
    SELECT poll_id, CASE WHEN station IS NOT NULL AND pollutant_id IS NOT NULL THEN [station, pollutant_id] END AS slot,
           count(DISTINCT page_id) OVER (PARTITION BY poll_id, station, pollutant_id) AS slot_pages
    FROM snapshot_rows
), counted AS (
    SELECT poll_id, count(*) AS fetched, count(DISTINCT slot) AS slots, count(slot) - slots AS doubled,
           count(DISTINCT slot) FILTER (slot_pages > 1) AS slots_on_several_pages,
           (SELECT max(total_records)::BIGINT FROM feed_pages p WHERE p.poll_id = s.poll_id) AS advertised
    FROM slotted s GROUP BY poll_id
)
SELECT *, CASE WHEN advertised IS NOT NULL THEN greatest(advertised - slots, 0) END AS missed FROM counted
