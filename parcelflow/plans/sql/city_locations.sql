-- The four location levels of every city text in the orders.
WITH cities AS (
    SELECT sender_city AS city FROM parcel_orders UNION SELECT recipient_city FROM parcel_orders
), forms AS (
    SELECT city, if(city = '', 'Unknown', city) AS name,
           upper(regexp_replace(name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS form
    FROM cities
), gazetteer(form, province, city, district, subdistrict) AS (
    VALUES ('BANDUNG', 'Jawa Barat', 'Kota Bandung', 'Coblong', 'Dago'),
           ('JAKARTA', 'DKI Jakarta', 'Kota Jakarta Selatan', 'Kebayoran Baru', 'Selong'),
           ('SURABAYA', 'Jawa Timur', 'Kota Surabaya', 'Gubeng', 'Gubeng')
)
SELECT f.city,
       coalesce(g.province, if(regexp_matches(form, 'BDG|BANDUNG'), 'Jawa Barat', 'Unknown')) AS province,
       coalesce(g.city, if('KOTA' IN regexp_split_to_array(form, '[\s\pZ\x0B\x85]+'), '', 'Kota ') || name)
           AS city_kabupaten,
       coalesce(district, 'Unknown') AS district_kecamatan,
       coalesce(subdistrict, 'Unknown') AS subdistrict_kelurahan
FROM forms f LEFT JOIN gazetteer g USING (form)
