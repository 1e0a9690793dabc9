-- uses: feed_health, latest_hours, dark_stations, stuck_now, jumps_recent
SELECT latest_hour, (SELECT count(*) FROM latest_hours) AS stations_known, stations AS reporting_latest_hour,
       stations_with_aqi AS with_valid_aqi, (SELECT count(*) FROM dark_stations) AS dark_stations,
       (SELECT count(*) FROM stuck_now) AS stuck_sensors, (SELECT count(*) FROM jumps_recent) AS implausible_jumps,
       24 AS window_hours
FROM feed_health
