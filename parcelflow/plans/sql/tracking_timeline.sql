-- Each waybill's scans, numbered.
-- uses: scan_ingest
SELECT scan_id, awb, row_number() OVER (PARTITION BY awb ORDER BY scanned_at, scan_id) AS step,
       if(step = count(*) OVER (PARTITION BY awb), 'active', 'completed') AS state,
       scanned_at, location_code, activity_code
FROM scan_ingest
