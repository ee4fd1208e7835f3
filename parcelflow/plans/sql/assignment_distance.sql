-- Each assignment with its courier's latest position of the 30 minutes before.
-- uses: event_normalization, courier_fixes
SELECT seq, awb, e.courier_id, event_time, ping_id,
       12742 * asin(sqrt(
           sin(radians(latitude - sender_lat) / 2) ^ 2
           + cos(radians(latitude)) * cos(radians(sender_lat)) * sin(radians(longitude - sender_lng) / 2) ^ 2
       )) AS distance_km
FROM event_normalization e
JOIN parcel_orders USING (awb)
LEFT JOIN courier_fixes f
       ON f.courier_id = e.courier_id AND pinged_at BETWEEN event_time - INTERVAL 30 MINUTE AND event_time
WHERE e.courier_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY pinged_at DESC, ping_id DESC) = 1
