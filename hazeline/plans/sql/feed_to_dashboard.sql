-- uses: messages=published_messages, latest_hours
SELECT station, hour_ts, city, state, aqi, category, dominant, pollutants_reporting, insufficient_reason,
       (SELECT count(*) FROM station_aqi_hourly h WHERE h.station = l.station) AS hours_stored
FROM latest_hours l
