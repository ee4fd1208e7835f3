-- The price and promise of each request.
-- uses: priced_shipments
SELECT request_id, 'CALC-ONLY' AS awb, distance, volumetric_weight, chargeable_weight, zone_multiplier,
       tarif_total, eta, 'Calculated' AS status
FROM priced_shipments
WHERE request_id IS NOT NULL
