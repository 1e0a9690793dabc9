-- uses: stuck_at_last
SELECT station, list_sort(list(pollutant)) AS stuck_pollutants FROM stuck_at_last GROUP BY station
