-- The n-th pickup of a zone with its n-th free courier.
WITH pickups AS (
    SELECT call_id, coalesce(order_id, '') AS awb, coalesce(zone, '') AS zone
    FROM shipping_calls
    WHERE kind = 'dispatch'
), queued AS (
    SELECT *, if(awb = '', NULL, row_number() OVER (PARTITION BY zone, awb = '' ORDER BY call_id)) AS turn
    FROM pickups
), free AS (
    SELECT id, zone, row_number() OVER (PARTITION BY zone ORDER BY id) AS turn
    FROM couriers
    WHERE status = 'AVAILABLE'
)
SELECT call_id, awb, zone,
       CASE WHEN awb = '' THEN 'rejected' WHEN id IS NULL THEN 'no_courier' ELSE 'assigned' END AS outcome,
       if(id IS NULL, NULL, 'DSP-' || awb) AS dispatch_id, id AS courier_id,
       if(id IS NULL, NULL, 'Jemput paket di zona ' || zone) AS route_instruction
FROM queued LEFT JOIN free USING (zone, turn)
