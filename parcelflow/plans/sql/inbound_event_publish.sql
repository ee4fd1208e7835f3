-- The message for each hub scan.
SELECT scan_id, 'tracking' AS topic, coalesce(resi, '') AS msg_key,
       'EVT-INB-' || msg_key || strftime(received_at, '-%Y%m%d%H%M%S') AS event_id,
       'package.in_transit' AS event_type, 'customer@parcels.example' AS user_id,
       concat('Warehouse ', warehouse_id) AS location, received_at AS occurred_at,
       to_json({event_id: event_id, event_type: event_type, user_id: user_id, awb: msg_key,
                occurred_at: replace(received_at::TEXT, ' ', 'T') || 'Z',
                metadata: {location: location, status: 'inventory.inbound'}})::TEXT AS payload
FROM hub_scans
