-- The service dimension without its hash key.
-- uses: event_normalization
SELECT service_type, arg_max(o.has_insurance, seq) AS has_insurance, arg_max(o.has_packing, seq) AS has_packing,
       if(service_type = 'EXPRESS', 1500, 1000)::DOUBLE AS base_price_per_km,
       if(arg_min(o.has_insurance, seq), 5000, 0)::DOUBLE AS insurance_fee
FROM event_normalization JOIN parcel_orders o USING (awb)
WHERE topic = 'order'
GROUP BY service_type
