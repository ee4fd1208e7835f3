-- What each manifest carries.
-- uses: manifest_lifecycle, manifest_loading
SELECT m.manifest_id, truck_id, m.status, count(l.awb) AS parcels,
       count(*) FILTER (is_express) AS express_parcels, count(l.awb) - count(o.awb) AS parcels_without_order,
       coalesce(sum(package_weight) FILTER (package_weight > 0), 0) AS weight_kg,
       coalesce(sum(package_length * package_width * package_height / 1e6), 0) AS volume_m3,
       coalesce(sum(tarif_total), 0) AS revenue
FROM manifest_lifecycle m
LEFT JOIN manifest_loading l ON l.manifest_id = m.manifest_id AND outcome = 'loaded'
LEFT JOIN inbound_packages p ON p.resi = l.awb
LEFT JOIN parcel_orders o ON o.awb = l.awb
GROUP BY ALL
