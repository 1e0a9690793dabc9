SELECT request_id, endpoint, station, timezone('UTC', requested_at) AS period_end,
       period_end - to_hours(coalesce(window_hours, 48)) AS period_start
FROM history_requests WHERE coalesce(window_hours, 48) BETWEEN 1 AND 336
