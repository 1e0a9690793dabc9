-- uses: placed_requests, requested_periods
SELECT 'nearest' AS endpoint, request_id, timezone('UTC', requested_at) AS requested_at,
       CASE WHEN request_id IN (SELECT request_id FROM placed_requests) THEN 'bad_limit'
            ELSE 'bad_coordinates' END AS reason
FROM nearest_requests
WHERE request_id NOT IN (SELECT request_id FROM placed_requests WHERE coalesce(max_results, 3) BETWEEN 1 AND 10)
UNION ALL
SELECT endpoint, request_id, timezone('UTC', requested_at),
       CASE WHEN endpoint IN ('history', 'jumps') THEN 'bad_window' ELSE 'unknown_endpoint' END
FROM history_requests
WHERE request_id NOT IN (SELECT request_id FROM requested_periods WHERE endpoint IN ('history', 'jumps'))
