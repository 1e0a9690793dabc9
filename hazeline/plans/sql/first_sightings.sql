-- uses: snapshot_rows
SELECT * FROM snapshot_rows
QUALIFY row_number() OVER (
    PARTITION BY station, pollutant_id, last_update ORDER BY polled_at, page_offset, page_id, record_no
) = 1
