-- The valid old-shape scans of the tracking topic.
-- uses: message_decode, readable_times
SELECT seq, resi_id AS awb, coalesce(location_code, '') AS location_code,
       coalesce(activity_code, '') AS activity_code, nullif(photo_url, '') AS photo_url,
       coalesce(utc_time, received_at) AS scanned_at
FROM message_decode LEFT JOIN readable_times ON time_text = timestamp_text
WHERE topic = 'tracking' AND resi_id <> '' AND (timestamp_text IS NULL OR is_strict)
