-- uses: requested_periods, pollutant_jumps
SELECT request_id, j.*
FROM requested_periods JOIN pollutant_jumps j USING (station)
WHERE endpoint = 'jumps' AND hour_ts > period_start AND hour_ts <= period_end
