-- The events that change no shipment.
-- uses: event_normalization, shipment_openings
SELECT seq, topic, awb, courier_id,
       CASE WHEN topic = 'order' AND awb NOT IN (SELECT awb FROM parcel_orders) THEN 'unknown_order'
            WHEN topic = 'shipping' AND c.id IS NULL THEN 'unknown_courier'
            WHEN topic <> 'order' AND NOT coalesce(opened_seq < seq, false) THEN 'no_shipment' END AS reason,
       coalesce(opened_seq > seq, false) AS opens_later
FROM event_normalization LEFT JOIN shipment_openings USING (awb) LEFT JOIN couriers c ON c.id = courier_id
WHERE reason IS NOT NULL
