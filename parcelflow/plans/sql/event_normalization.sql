-- The usable messages as canonical events.
-- uses: routed_messages, readable_times
SELECT seq, topic, received_at, nullif(event_id, '') AS event_id, nullif(event_type, '') AS event_type,
       waybill AS awb,
       CASE WHEN topic = 'shipping' THEN 'PICKED_UP'
            WHEN topic = 'order' THEN NULL
            WHEN activity ^@ 'package.' THEN upper(replace(activity, 'package.', ''))
            ELSE activity END AS status,
       CASE WHEN topic <> 'tracking' THEN NULL
            WHEN place ^@ 'Warehouse ' THEN replace(place, 'Warehouse ', '')
            ELSE place END AS hub,
       CASE WHEN topic = 'shipping' THEN nullif(meta_courier_id, '') END AS courier_id,
       coalesce(t.utc_time, received_at) AS event_time, coalesce(t.local_time, received_at) AS local_time
FROM routed_messages m LEFT JOIN readable_times t USING (time_text)
WHERE waybill IS NOT NULL AND (m.time_text IS NULL OR t.local_time IS NOT NULL)
