-- Features and label of the delivered shipments.
-- uses: dated_shipments
SELECT awb, distance_km, package_weight, volumetric_weight, (service_type = 'EXPRESS')::DOUBLE AS is_express,
       actual_duration_hours,
       (created_at + to_microseconds(round(greatest(actual_duration_hours, 0) * 3.6e9)::BIGINT))::DATE AS known_on
FROM dated_shipments
WHERE order_status = 'DELIVERED' AND actual_duration_hours IS NOT NULL
