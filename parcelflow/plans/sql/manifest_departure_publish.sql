-- The message for each parcel on board at each depart call.
-- uses: manifest_loading
SELECT d.call_id, awb, d.manifest_id, 'tracking' AS topic, awb AS msg_key,
       concat('EVT-DEP-', d.call_id, '-', awb) AS event_id, 'Warehouse ' || s.warehouse_id AS location,
       d.received_at AS occurred_at,
       json_merge_patch('{}', to_json({
           event_id: event_id, event_type: 'package.in_transit', user_id: 'customer@parcels.example', awb: awb,
           occurred_at: replace(d.received_at::TEXT, ' ', 'T') || 'Z',
           metadata: {manifest_id: d.manifest_id, status: 'DEPARTED', location: location}}))::TEXT AS payload
FROM manifest_calls d
JOIN manifest_loading l ON l.manifest_id = d.manifest_id AND l.call_id < d.call_id AND outcome = 'loaded'
LEFT JOIN (FROM hub_scans WHERE warehouse_id <> '') s ON s.resi = awb AND s.received_at <= d.received_at
WHERE kind = 'depart'
QUALIFY row_number() OVER (PARTITION BY d.call_id, awb ORDER BY s.received_at DESC, scan_id DESC) = 1
