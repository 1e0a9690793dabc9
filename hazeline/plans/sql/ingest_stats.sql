-- uses: messages=decoded_log, first_accepted
WITH happenings AS (
    SELECT arrived_at, 'consumed' AS what FROM messages
    UNION ALL SELECT arrived_at, 'rejected' FROM screened_messages WHERE reason IS NOT NULL
    UNION ALL SELECT arrived_at, 'flagged' FROM accepted_messages WHERE len(quality_flags) > 0
    UNION ALL SELECT arrived_at, 'inserted' FROM first_accepted
)
SELECT date_trunc('hour', arrived_at) AS arrival_hour,
       count(*) FILTER (what = 'consumed') AS consumed, count(*) FILTER (what = 'rejected') AS rejected,
       count(*) FILTER (what = 'flagged') AS flagged, count(*) FILTER (what = 'inserted') AS inserted,
       consumed - rejected - inserted AS duplicates
FROM happenings GROUP BY arrival_hour
