-- uses: decoded_log
SELECT * EXCLUDE (payload, well_formed) FROM decoded_log WHERE well_formed
