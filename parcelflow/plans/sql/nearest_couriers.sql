-- Each pickup compared with every free courier of its zone.
-- uses: courier_fixes
WITH candidates AS (
    SELECT id, zone, latitude, longitude
    FROM couriers JOIN courier_fixes ON courier_id = id
    WHERE status = 'AVAILABLE'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY pinged_at DESC, ping_id DESC) = 1
)
SELECT call_id, awb, coalesce(p.zone, '') AS zone, id AS courier_id,
       round(12742000 * asin(sqrt(
           sin(radians(latitude - sender_lat) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(sender_lat)) * sin(radians(longitude - sender_lng) / 2) ^ 2
       )))::BIGINT AS distance_m
FROM shipping_calls p
JOIN parcel_orders ON awb = order_id
LEFT JOIN candidates c ON c.zone = coalesce(p.zone, '')
WHERE kind = 'dispatch'
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY distance_m, id) = 1
