-- The first message of each event id, and all messages without one.
-- uses: message_decode
SELECT seq, m.topic, nullif(m.event_id, '') AS event_id, m.received_at, payload
FROM message_decode m JOIN bus_messages USING (seq)
WHERE NOT malformed
QUALIFY coalesce(m.event_id, '') = '' OR seq = min(seq) OVER (PARTITION BY m.event_id)
