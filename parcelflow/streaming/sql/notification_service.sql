-- Each message as a customer message or a rejection.
-- uses: message_decode, readable_times
WITH templates(event_type, channel, subject, wording) AS (
    VALUES ('order.created', 'push', 'Order received', 'Your waybill is {0}. A courier will call within a day.'),
           ('package.picked_up', 'push', 'Parcel collected', '{1}: a courier collected parcel {0}.'),
           ('package.in_transit', 'push', 'Parcel on its way', 'Last scan of parcel {0}: {2}'),
           ('package.delivered', 'push', 'Parcel delivered', 'Parcel {0} has reached its recipient.'),
           ('package.delivery_failed', 'email', 'We could not deliver', 'Parcel {0} is still with us: {3}')
), judged AS (
    SELECT *, CASE WHEN malformed OR (occurred_at IS NOT NULL AND is_strict IS NOT TRUE) THEN 'malformed'
                   WHEN coalesce(user_id, '') = '' THEN 'no_user'
                   WHEN coalesce(awb, '') = '' THEN 'no_awb'
                   WHEN channel IS NULL THEN 'unknown_type' END AS reject_reason
    FROM message_decode LEFT JOIN readable_times ON time_text = occurred_at LEFT JOIN templates USING (event_type)
)
SELECT seq, coalesce(event_id, '') AS event_id, event_type, user_id, awb, channel, subject,
       format(wording, awb, strftime(coalesce(local_time, received_at), '%d %b %Y, %H:%M'),
              coalesce(meta_location, ''), coalesce(meta_reason, '')) AS body,
       reject_reason
FROM judged
WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT seq, reject_reason FROM judged WHERE reject_reason IS NOT NULL
