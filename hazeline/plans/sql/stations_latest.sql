-- uses: latest_hours, latest_completeness, jump_flags
SELECT station, city, state, latitude, longitude, hour_ts, aqi, category, dominant, pollutants_reporting,
       insufficient_reason, pm25, pm10, no2, so2, co, o3, nh3, hours_reported, meets_16h_rule, flagged_pollutants
FROM latest_hours NATURAL LEFT JOIN latest_completeness NATURAL LEFT JOIN jump_flags
ORDER BY aqi DESC NULLS LAST, station
