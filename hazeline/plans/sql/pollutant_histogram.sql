-- uses: snapshot_rows
SELECT poll_id, pollutant_id, count(*) AS record_count FROM snapshot_rows GROUP BY ALL
