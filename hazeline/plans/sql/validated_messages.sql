-- uses: messages=decoded_log, accepted_messages
SELECT * EXCLUDE (arrived_at) FROM accepted_messages
