-- The location dimension without its hash key.
-- uses: dated_shipments, city_locations
SELECT DISTINCT * EXCLUDE (city)
FROM city_locations
WHERE city IN (SELECT sender_city FROM dated_shipments UNION SELECT recipient_city FROM dated_shipments)
