-- uses: latest_hours
SELECT (row_number() OVER (ORDER BY aqi DESC NULLS LAST, station))::INTEGER AS list_position,
       station, city, state, hour_ts, aqi, category, dominant, insufficient_reason
FROM latest_hours QUALIFY list_position <= 100
