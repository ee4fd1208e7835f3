-- The typed envelope of each message of the three topics.
SELECT seq, topic, received_at, body IS NULL AS malformed,
       body ->> '$.event_id' AS event_id, body ->> '$.event_type' AS event_type,
       body ->> '$.user_id' AS user_id, body ->> '$.awb' AS awb, body ->> '$.occurred_at' AS occurred_at,
       body ->> '$.resi_id' AS resi_id, body ->> '$.location_code' AS location_code,
       body ->> '$.activity_code' AS activity_code, body ->> '$.photo_url' AS photo_url,
       body ->> '$.timestamp' AS timestamp_text, body ->> '$.metadata.courier_id' AS meta_courier_id,
       body ->> '$.metadata.location' AS meta_location, body ->> '$.metadata.reason' AS meta_reason
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM bus_messages
    WHERE topic IN ('order', 'shipping', 'tracking')
)
