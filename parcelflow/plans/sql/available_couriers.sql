-- The free couriers of the zones with a pickup request.
SELECT id AS courier_id, zone, name, phone_number, vehicle_type
FROM couriers
WHERE status = 'AVAILABLE' AND zone <> '' AND zone IN (SELECT zone FROM shipping_calls WHERE kind = 'dispatch')
