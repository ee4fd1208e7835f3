-- The booked requests; the n-th request of a prefix gets its n-th unused serial.
-- uses: priced_shipments
WITH codes(city, code) AS (
    VALUES ('BANDUNG', 'BDG'), ('JAKARTA', 'JKT'), ('SURABAYA', 'SUB'), ('SEMARANG', 'SMG'), ('MEDAN', 'MES'),
           ('MAKASSAR', 'UPG'), ('YOGYAKARTA', 'YRK'), ('DENPASAR', 'DPS')
), prefixed AS (
    SELECT *, coalesce(code, if(length(sender_city) < 3, 'BDG', left(upper(sender_city), 3)))
              || strftime(created_at, '%y%m%d%H%M%S') AS awb_prefix
    FROM priced_shipments LEFT JOIN codes ON city = upper(sender_city)
    WHERE request_id IS NOT NULL
), serials AS (
    SELECT awb_prefix, awb_prefix || to_base(unnest(range(count(*))), 36, 4) AS awb
    FROM (SELECT awb_prefix FROM prefixed UNION ALL SELECT left(awb, 15) FROM parcel_orders)
    GROUP BY awb_prefix
), unused AS (
    SELECT *, row_number() OVER (PARTITION BY awb_prefix ORDER BY awb) AS nth
    FROM serials ANTI JOIN parcel_orders USING (awb)
)
SELECT request_id, awb, awb_prefix, sender_email, sender_city, recipient_city, service_type, package_weight,
       volumetric_weight, distance, tarif_total, eta, 'Shipment Created' AS status, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY awb_prefix ORDER BY request_id) AS nth FROM prefixed)
JOIN unused USING (awb_prefix, nth)
