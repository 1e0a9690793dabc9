-- uses: station_history, jump_history
WITH answers AS (
    SELECT request_id, hour_ts, dominant AS pollutant, aqi::DOUBLE AS idx FROM station_history
    UNION ALL
    SELECT request_id, hour_ts, pollutant, idx FROM jump_history
)
SELECT request_id, endpoint, station, coalesce(r.window_hours, 48) AS window_hours,
       list(strftime(hour_ts, '%Y-%m-%dT%H:%M:%S+00:00') ORDER BY hour_ts, pollutant) AS times,
       list(pollutant ORDER BY hour_ts, pollutant) AS pollutants,
       list(idx ORDER BY hour_ts, pollutant) AS index_values
FROM history_requests r JOIN answers USING (request_id)
GROUP BY request_id, endpoint, station, r.window_hours
