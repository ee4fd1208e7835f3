-- Each message with the waybill and the time text that its topic makes it use.
-- uses: message_decode
SELECT *,
       coalesce(CASE WHEN topic = 'tracking' THEN nullif(resi_id, '') END, nullif(awb, '')) AS waybill,
       CASE topic WHEN 'shipping' THEN nullif(occurred_at, '')
                  WHEN 'tracking' THEN coalesce(nullif(timestamp_text, ''), nullif(occurred_at, ''))
       END AS time_text,
       coalesce(nullif(activity_code, ''), nullif(event_type, ''), 'IN_TRANSIT') AS activity,
       coalesce(nullif(location_code, ''), nullif(meta_location, ''), 'WH-BDG') AS place
FROM message_decode
