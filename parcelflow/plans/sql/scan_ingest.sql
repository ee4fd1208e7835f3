-- The tracking log.
SELECT DISTINCT scan_id, resi_id AS awb, coalesce(location_code, '') AS location_code,
       coalesce(activity_code, '') AS activity_code, nullif(photo_url, '') AS photo_url,
       coalesce(scanned_at, received_at) AS scanned_at, received_at
FROM tracking_scans
WHERE resi_id <> ''
