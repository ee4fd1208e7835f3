-- The messages that give no event.
-- uses: routed_messages, event_normalization
SELECT m.seq, m.topic, m.received_at,
       CASE WHEN malformed THEN 'malformed' WHEN waybill IS NULL THEN 'no_awb' ELSE 'bad_time' END AS reason,
       payload
FROM routed_messages m JOIN bus_messages USING (seq) ANTI JOIN event_normalization USING (seq)
