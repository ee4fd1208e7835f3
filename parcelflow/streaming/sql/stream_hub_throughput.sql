-- Timely scans per hub and hour.
-- uses: scan_ingest
SELECT location_code, date_trunc('hour', scanned_at) AS hour_start, count(*) AS scans,
       count(*) FILTER (upper(activity_code) = 'AT_HUB') AS arrivals,
       count(*) FILTER (upper(activity_code) = 'IN_TRANSIT') AS departures,
       count(*) FILTER (upper(activity_code) = 'DELIVERED') AS deliveries
FROM scan_ingest
WHERE received_at <= scanned_at + INTERVAL 24 HOUR
GROUP BY ALL
