SELECT * REPLACE (timezone('UTC', requested_at) AS requested_at)
FROM nearest_requests WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
