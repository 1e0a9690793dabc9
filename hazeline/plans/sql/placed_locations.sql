-- uses: directory_capability
SELECT location_id, latitude, longitude FROM directory_capability WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
