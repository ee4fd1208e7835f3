-- When each order first reached each stage.
-- uses: event_normalization
SELECT awb, created_at, min(event_time) FILTER (topic = 'shipping') AS picked_up_at,
       min(event_time) FILTER (upper(e.status) IN ('IN_TRANSIT', 'AT_HUB')) AS first_hub_at,
       min(event_time) FILTER (upper(e.status) = 'OUT_FOR_DELIVERY') AS out_for_delivery_at,
       min(event_time) FILTER (upper(e.status) = 'DELIVERED') AS delivered_at,
       count(DISTINCT event_time) FILTER (upper(e.status) = 'DELIVERY_FAILED') AS failed_attempts,
       count(DISTINCT hub) AS hubs_visited
FROM parcel_orders LEFT JOIN event_normalization e USING (awb)
GROUP BY awb, created_at
