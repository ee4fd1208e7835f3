-- Every party compared with the centre of every city that has a hub.
WITH parties AS (
    SELECT *, upper(regexp_replace(city, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS form,
           abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0) AS usable
    FROM (SELECT awb, 'sender' AS role, sender_city AS city, sender_lat AS lat, sender_lng AS lng FROM parcel_orders
          UNION ALL
          SELECT awb, 'recipient', recipient_city, recipient_lat, recipient_lng FROM parcel_orders)
), centres AS (
    SELECT form AS nearest_city, median(lat) AS centre_lat, median(lng) AS centre_lng
    FROM parties
    WHERE usable AND form <> ''
      AND form IN (SELECT upper(regexp_replace(city, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) FROM warehouses)
    GROUP BY form
)
SELECT awb, role, city, nearest_city,
       round(12742000 * asin(sqrt(
           sin(radians(lat - centre_lat) / 2) ^ 2
           + cos(radians(lat)) * cos(radians(centre_lat)) * sin(radians(lng - centre_lng) / 2) ^ 2
       )))::BIGINT AS distance_m,
       CASE WHEN nearest_city IS NULL THEN 'unchecked'
            WHEN form = nearest_city THEN 'confirmed'
            WHEN form IN (SELECT nearest_city FROM centres) THEN 'mismatch'
            ELSE 'inferred' END AS outcome
FROM parties LEFT JOIN centres ON usable
QUALIFY row_number() OVER (PARTITION BY awb, role ORDER BY distance_m, nearest_city) = 1
