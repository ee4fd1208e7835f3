-- Each waybill's scans as one list.
-- uses: scan_ingest
SELECT awb, count(*) AS scans,
       list(struct_pack(scanned_at, location_code, activity_code, photo_url) ORDER BY scanned_at, scan_id) AS history
FROM scan_ingest
GROUP BY awb
