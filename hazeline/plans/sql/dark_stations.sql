-- uses: station_aqi_hourly, clock
SELECT station, city, state, last_seen, round(silence / 3600)::BIGINT AS hours_dark
FROM (
    SELECT station, city, state, max(hour_ts) AS last_seen, min(epoch(latest_hour) - epoch(hour_ts)) AS silence
    FROM station_aqi_hourly, clock GROUP BY ALL
)
WHERE silence >= 21600 ORDER BY hours_dark DESC, station
