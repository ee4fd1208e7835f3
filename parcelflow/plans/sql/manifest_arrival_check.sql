-- Each parcel of an arrived truck against the scans of the receiving hub.
-- uses: manifest_creations, manifest_loading
WITH arrivals AS (
    SELECT c.manifest_id, coalesce(c.warehouse_id, '') AS warehouse_id, c.received_at AS arrived_at
    FROM manifest_calls c JOIN manifest_creations m ON m.manifest_id = c.manifest_id AND m.call_id < c.call_id
    WHERE c.kind = 'receive'
    QUALIFY row_number() OVER (PARTITION BY c.manifest_id ORDER BY c.call_id) = 1
)
SELECT manifest_id, awb, a.warehouse_id, arrived_at,
       CASE WHEN a.warehouse_id = '' THEN 'no_hub' WHEN count(scan_id) > 0 THEN 'scanned' ELSE 'missing' END
           AS outcome,
       min(s.received_at) AS scanned_at
FROM manifest_loading l
JOIN arrivals a USING (manifest_id)
LEFT JOIN hub_scans s
       ON s.resi = awb AND s.warehouse_id = nullif(a.warehouse_id, '')
      AND s.received_at BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 24 HOUR
WHERE l.outcome = 'loaded'
GROUP BY manifest_id, awb, a.warehouse_id, arrived_at
