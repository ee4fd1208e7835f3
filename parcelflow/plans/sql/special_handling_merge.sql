-- Each parcel's handling note after all hub scans.
SELECT p.resi AS awb,
       if(scan_id IS NULL, special_handling, array_to_string([coalesce(x, '') FOR x IN instructions], ','))
           AS special_handling,
       scan_id AS source_scan_id
FROM inbound_packages p LEFT JOIN hub_scans s ON s.resi = p.resi AND len(instructions) > 0
QUALIFY row_number() OVER (PARTITION BY p.resi ORDER BY scan_id DESC) = 1
