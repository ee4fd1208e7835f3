-- The announcements of the orders that have none.
-- uses: shipment_openings
SELECT 'order' AS topic, awb AS msg_key, 'EVT-ORD-' || awb AS event_id, 'order.created' AS event_type,
       sender_email AS user_id, created_at AS occurred_at,
       to_json({event_id: event_id, event_type: event_type, user_id: user_id, awb: awb,
                occurred_at: replace(created_at::TEXT, ' ', 'T') || 'Z', metadata: {status: status}})::TEXT
           AS payload
FROM parcel_orders ANTI JOIN shipment_openings USING (awb)
