-- The shipment fact with its keys resolved.
-- uses: shipment_writes, city_locations, heuristic_durations
WITH state AS (
    SELECT awb, arg_max(order_status, seq) AS order_status, arg_max(warehouse_id, seq) AS warehouse_id,
           arg_max(courier_id, seq) AS courier, arg_max(vehicle, seq) AS vehicle, arg_max(hours, seq) AS hours,
           count(*) FILTER (topic <> 'order') AS notifications
    FROM shipment_writes
    WHERE seq >= opened_seq
    GROUP BY awb
)
SELECT awb, strftime(created_at, '%Y%m%d')::INT AS date_key,
       origin.province AS origin_province, origin.city_kabupaten AS origin_city,
       destination.province AS destination_province, destination.city_kabupaten AS destination_city,
       service_type, warehouse_id, order_status, coalesce(courier, 'N/A') AS courier_id, tarif_total,
       h.distance_km, h.package_weight, h.volumetric_weight, predicted_duration_hours,
       hours AS actual_duration_hours, hours - predicted_duration_hours AS eta_prediction_error,
       if(courier IS NULL, 0, 0.7 * tarif_total) AS driver_earnings,
       CASE WHEN courier IS NULL THEN 0
            WHEN 'MOTOR' IN vehicle THEN 4.8
            WHEN 'CAR' IN vehicle OR 'VAN' IN vehicle THEN 4.7
            WHEN 'TRUCK' IN vehicle THEN 4.6
            ELSE 4.7 END::DOUBLE AS driver_rating,
       notifications::INT AS notification_count
FROM state
JOIN parcel_orders USING (awb)
JOIN heuristic_durations h USING (awb)
JOIN city_locations origin ON origin.city = sender_city
JOIN city_locations destination ON destination.city = recipient_city
