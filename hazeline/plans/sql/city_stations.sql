-- uses: snapshot_rows
SELECT station, count(DISTINCT poll_id) AS polls
FROM snapshot_rows WHERE station IS NOT NULL AND contains(lower(city), 'velmora')
GROUP BY station ORDER BY station
