-- Mean distance and base price per pair of cities.
-- uses: priced_shipments
SELECT sender_city AS origin_city, recipient_city AS destination_city, count(*) AS order_count,
       avg(distance) AS distance_km, avg(base_price) AS base_price
FROM priced_shipments
WHERE request_id IS NULL
GROUP BY ALL
