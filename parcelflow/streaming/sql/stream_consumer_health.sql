-- Every message of the three topics, accounted for by topic and hour of receipt.
-- uses: message_quarantine, orphan_events, event_normalization
SELECT m.topic, date_trunc('hour', m.received_at) AS hour_start, count(*) AS messages,
       count(*) - count(o.seq) - count(q.seq) AS applied, count(o.seq) AS orphaned, count(q.seq) AS quarantined,
       count(*) FILTER (e.received_at > e.event_time + INTERVAL 5 SECOND) AS stale, max(seq) AS last_seq
FROM bus_messages m
LEFT JOIN message_quarantine q USING (seq)
LEFT JOIN orphan_events o USING (seq)
LEFT JOIN event_normalization e USING (seq)
WHERE m.topic IN ('order', 'shipping', 'tracking')
GROUP BY ALL
