-- Travel times per directed link.
-- uses: tracking_timeline
WITH legs AS (
    SELECT a.location_code AS from_hub, b.location_code AS to_hub,
           (epoch_us(b.scanned_at) - epoch_us(a.scanned_at)) // 1000000 AS seconds
    FROM tracking_timeline a JOIN tracking_timeline b ON b.awb = a.awb AND b.step = a.step + 1
    WHERE a.activity_code = 'IN_TRANSIT' AND b.activity_code = 'AT_HUB'
)
SELECT from_hub, to_hub, count(*) AS legs, min(seconds) AS min_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM legs
WHERE seconds >= 1 AND from_hub <> to_hub
  AND from_hub IN (SELECT warehouse_id FROM warehouses) AND to_hub IN (SELECT warehouse_id FROM warehouses)
GROUP BY from_hub, to_hub
