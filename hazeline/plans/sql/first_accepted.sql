-- uses: accepted_messages
SELECT * FROM accepted_messages
QUALIFY row_number() OVER (PARTITION BY station, pollutant, event_time ORDER BY arrived_at, message_id) = 1
