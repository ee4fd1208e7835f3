-- Each waybill's scans in lists of 50.
-- uses: scan_ingest, tracking_timeline
SELECT awb, (step - 1) // 50 + 1 AS page, count(*) AS scans,
       list(struct_pack(scanned_at, location_code, activity_code, photo_url) ORDER BY step) AS history
FROM scan_ingest JOIN (SELECT scan_id, step FROM tracking_timeline) USING (scan_id)
GROUP BY awb, page
