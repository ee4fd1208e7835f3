-- What each event of a shipment would write into its row; null where it leaves a column alone.
-- uses: event_normalization, shipment_openings
SELECT e.awb, seq, topic, event_id, event_time, opened_seq,
       CASE WHEN topic = 'order' THEN o.status WHEN topic = 'tracking' OR c.id IS NOT NULL THEN e.status END
           AS order_status,
       if(topic = 'order', coalesce(p.warehouse_id, 'WH-BDG'), hub) AS warehouse_id,
       c.id AS courier_id, upper(c.vehicle_type) AS vehicle,
       CASE WHEN topic = 'tracking' AND upper(e.status) = 'DELIVERED'
            THEN (epoch_us(local_time) - epoch_us(o.created_at)) / 1e6 / 3600 END AS hours
FROM event_normalization e
JOIN shipment_openings USING (awb)
JOIN parcel_orders o USING (awb)
LEFT JOIN inbound_packages p ON p.resi = e.awb
LEFT JOIN couriers c ON c.id = e.courier_id
