-- Each dead event with the first message that carried it.
-- uses: dead_letters, message_decode
SELECT event_id, attempts, if(seq IS NULL, 'not_found', 'resent') AS outcome, seq, topic, msg_key, payload
FROM dead_letters
LEFT JOIN (SELECT event_id, min(seq) AS seq FROM message_decode GROUP BY event_id) USING (event_id)
LEFT JOIN bus_messages USING (seq)
WHERE state = 'dead'
