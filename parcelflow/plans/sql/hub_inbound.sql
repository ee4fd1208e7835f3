-- The parcels after all hub scans.
SELECT resi AS awb, warehouse_id, if(seen IS NULL, status, 'AT_HUB') AS status, is_express, special_handling,
       updated_at, coalesce(seen, 0) AS scans
FROM inbound_packages LEFT JOIN (SELECT resi, count(*) AS seen FROM hub_scans GROUP BY resi) USING (resi)
