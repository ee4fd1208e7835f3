-- Requests (with a request_id) and stored orders (with the price charged) under the current tariff.
WITH requests AS (
    SELECT *, coalesce(sender.coordinate.latitude, 0) AS lat1, coalesce(sender.coordinate.longitude, 0) AS lng1,
           coalesce(recipient.coordinate.latitude, 0) AS lat2, coalesce(recipient.coordinate.longitude, 0) AS lng2,
           least(1, sin(radians(lat2 - lat1) / 2) ^ 2
                    + cos(radians(lat1)) * cos(radians(lat2)) * sin(radians(lng2 - lng1) / 2) ^ 2) AS h
    FROM (SELECT DISTINCT * FROM order_requests)
), shipments AS (
    SELECT request_id, NULL::DOUBLE AS charged, received_at AS created_at,
           coalesce(sender.email, '') AS sender_email, coalesce(sender.city, '') AS sender_city,
           coalesce(recipient.city, '') AS recipient_city, coalesce(recipient.full_address, '') AS address,
           coalesce(service_type, '') AS service_type, has_insurance, has_packing,
           coalesce(package.actual_weight, 0) AS package_weight,
           coalesce(package.length * package.width * package.height, 0) / 6000 AS volumetric_weight,
           12742 * atan2(sqrt(h), sqrt(1 - h)) AS distance
    FROM requests
    UNION ALL
    SELECT NULL, tarif_total, created_at, sender_email, sender_city, recipient_city, recipient_address,
           service_type, has_insurance, has_packing, package_weight,
           package_length * package_width * package_height / 6000, distance
    FROM parcel_orders
)
SELECT *,
       if(package_weight > 0 OR volumetric_weight > 0, greatest(package_weight, volumetric_weight), 1)
           AS chargeable_weight,
       lower(address || ' ' || recipient_city) AS place,
       CASE WHEN 'kopo' IN place THEN 25
            WHEN 'dayeuhkolot' IN place THEN 20
            WHEN 'rancaekek' IN place OR 'cibaduyut' IN place THEN 15
            ELSE 0 END AS surcharge_percent,
       (100 + surcharge_percent) / 100 AS zone_multiplier,
       5000 * chargeable_weight + 1000 * distance AS base_price,
       base_price * CASE service_type WHEN 'EXPRESS' THEN 1.5 WHEN 'CARGO' THEN 0.8 ELSE 1 END AS carriage,
       carriage * zone_multiplier + (if(has_insurance, 10000, 0) + if(has_packing, 20000, 0)) AS tarif_total,
       CASE service_type WHEN 'EXPRESS' THEN if(distance <= 100, '1 Hari', '2 Hari')
                         WHEN 'REGULAR' THEN if(distance <= 100, '2-3 Hari', '3-5 Hari')
                         ELSE '5-7 Hari' END AS eta
FROM shipments
