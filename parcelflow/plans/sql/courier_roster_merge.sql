-- The roster after all registrations and status changes.
WITH profiles AS (
    SELECT NULL::BIGINT AS call_id, id AS courier_id, name, phone_number, zone, status, vehicle_type FROM couriers
    UNION ALL
    SELECT call_id, courier_id, coalesce(name, ''), coalesce(phone_number, ''), coalesce(zone, ''),
           coalesce(nullif(status, ''), 'AVAILABLE'), coalesce(vehicle_type, '')
    FROM shipping_calls
    WHERE kind = 'register' AND courier_id <> ''
), latest AS (
    SELECT * FROM profiles QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY call_id DESC NULLS LAST) = 1
)
SELECT courier_id, name, phone_number, zone,
       coalesce((SELECT arg_max(coalesce(c.status, ''), c.call_id)
                 FROM shipping_calls c
                 WHERE kind = 'set_status' AND coalesce(c.courier_id, '') = p.courier_id
                   AND coalesce(c.call_id > p.call_id, true)), status) AS status,
       vehicle_type
FROM latest p
