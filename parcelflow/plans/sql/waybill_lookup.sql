-- Order and parcel status of each scanned waybill.
SELECT s.resi AS awb, o.awb IS NOT NULL AS order_found, tarif_total, distance, eta, o.status AS order_status,
       o.created_at, p.status AS parcel_status
FROM (SELECT DISTINCT resi FROM hub_scans WHERE resi <> '') s
LEFT JOIN parcel_orders o ON o.awb = s.resi
LEFT JOIN inbound_packages p ON p.resi = s.resi
