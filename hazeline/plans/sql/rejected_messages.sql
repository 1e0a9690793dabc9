-- uses: messages=decoded_log, screened_messages
SELECT message_id, payload, reason FROM screened_messages WHERE reason IS NOT NULL
