-- uses: first_accepted
SELECT * EXCLUDE (message_id, arrived_at) FROM first_accepted
