-- uses: messages=archived_then_logged, latest_hours
SELECT station, hour_ts, city, state, pollutants_reporting, aqi, dominant, category, insufficient_reason
FROM latest_hours
