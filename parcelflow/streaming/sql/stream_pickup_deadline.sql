-- Each announced waybill with its first shipping event within a day.
-- uses: event_normalization
WITH announced AS (
    SELECT awb, arg_min(received_at, seq) AS ordered_at FROM event_normalization WHERE topic = 'order' GROUP BY awb
)
SELECT o.awb, ordered_at, min(received_at) AS picked_up_at,
       CASE WHEN count(seq) > 0 THEN 'picked_up'
            WHEN (SELECT max(received_at) FROM bus_messages) > ordered_at + INTERVAL 24 HOUR THEN 'missed'
            ELSE 'waiting' END AS outcome
FROM announced o
LEFT JOIN event_normalization e
       ON e.awb = o.awb AND topic = 'shipping'
      AND received_at BETWEEN ordered_at - INTERVAL 24 HOUR AND ordered_at + INTERVAL 24 HOUR
GROUP BY o.awb, ordered_at
