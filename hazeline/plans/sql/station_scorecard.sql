-- uses: station_aqi_hourly, checked_values, clock
WITH gaps AS (
    SELECT *, date_sub('minute', lag(hour_ts) OVER (PARTITION BY station ORDER BY hour_ts), hour_ts) AS gap
    FROM station_aqi_hourly, clock
)
SELECT station, min(hour_ts) AS first_seen, max(hour_ts) AS last_seen, count(*) AS station_hours,
       count(aqi) AS hours_with_aqi, max(gap) AS longest_gap_minutes,
       100 * count(DISTINCT date_trunc('hour', hour_ts))
           / (1 + date_sub('hour', date_trunc('hour', min(hour_ts)), date_trunc('hour', max(latest_hour))))
                AS uptime_pct,
       (SELECT count(*) FROM checked_values c WHERE c.station = g.station AND stuck) AS stuck_readings,
       (SELECT count(*) FROM checked_values c WHERE c.station = g.station AND implausible) AS implausible_jumps
FROM gaps g GROUP BY station
