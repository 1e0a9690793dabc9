-- uses: steps=aqi_at_each_arrival
WITH revisions AS (
    SELECT station, hour_ts.ts AS hour_ts, hour_ts.arrived_at AS valid_from,
           pollutants_reporting, aqi, dominant, category, insufficient_reason
    FROM (SELECT *, [aqi::VARCHAR, dominant, category, insufficient_reason] AS shown FROM steps) s
    QUALIFY shown IS DISTINCT FROM lag(shown) OVER (PARTITION BY station, s.hour_ts.ts ORDER BY s.hour_ts.arrived_at)
)
SELECT station, hour_ts, (row_number() OVER w)::INTEGER AS revision_no, valid_from, lead(valid_from) OVER w AS valid_to,
       pollutants_reporting, aqi, dominant, category, insufficient_reason
FROM revisions WINDOW w AS (PARTITION BY station, hour_ts ORDER BY valid_from)
