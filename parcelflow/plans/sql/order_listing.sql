-- All orders, numbered from the newest.
SELECT row_number() OVER (ORDER BY created_at DESC, awb) AS list_position,
       awb, tarif_total, distance, eta, status, created_at
FROM parcel_orders
