-- Disagreements between the tracking log and the warehouse.
-- uses: scan_ingest, star_schema_load
WITH logged AS (
    SELECT awb, count(*) AS scans, max(scanned_at) AS last_scanned_at,
           bool_or(upper(activity_code) = 'DELIVERED') AS delivered
    FROM scan_ingest
    GROUP BY awb
)
SELECT awb,
       CASE WHEN s.awb IS NULL THEN 'not_in_warehouse'
            WHEN l.awb IS NULL THEN 'never_scanned'
            WHEN delivered AND actual_duration_hours IS NULL THEN 'delivered_only_in_log'
            WHEN NOT delivered AND actual_duration_hours IS NOT NULL THEN 'delivered_only_in_warehouse'
       END AS finding,
       coalesce(scans, 0) AS scans, last_scanned_at
FROM logged l FULL JOIN star_schema_load s USING (awb)
WHERE finding IS NOT NULL
