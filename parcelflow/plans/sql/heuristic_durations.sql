-- Each order's features and its rule-of-thumb delivery time.
SELECT awb, distance AS distance_km, package_weight,
       package_length * package_width * package_height / 6000 AS volumetric_weight,
       service_type = 'EXPRESS' AS is_express,
       round(greatest(distance / 50 * if(is_express, 2, 5) + 0.5 * package_weight, 1)::TEXT::DECIMAL(38, 18), 2)::DOUBLE
           AS predicted_duration_hours
FROM parcel_orders
