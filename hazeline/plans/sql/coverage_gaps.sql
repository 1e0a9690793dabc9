-- uses: labelled_requests
SELECT floor(latitude)::INTEGER AS cell_latitude, floor(longitude)::INTEGER AS cell_longitude, count(*) AS requests,
       count(*) FILTER (confidence = 'representative') AS representative,
       count(*) FILTER (confidence = 'indicative') AS indicative,
       count(*) FILTER (confidence = 'not_covered') AS not_covered, 100 * not_covered / requests AS not_covered_pct
FROM labelled_requests GROUP BY cell_latitude, cell_longitude
