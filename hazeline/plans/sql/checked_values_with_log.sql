-- uses: messages=archived_then_logged, checked_values
SELECT * FROM checked_values
