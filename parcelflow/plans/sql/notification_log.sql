-- The logged send attempts.
-- uses: notification_service
WITH originals AS (
    SELECT * FROM notification_service
    WHERE event_id <> ''
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
)
SELECT attempt_id, m.user_id, m.awb, m.channel, m.event_type, coalesce(success, false) AS success,
       attempted_at AS created_at
FROM send_attempts JOIN originals m USING (event_id)
UNION ALL
SELECT attempt_id, coalesce(user_id, ''), coalesce(awb, ''), channel, 'direct', coalesce(success, false), attempted_at
FROM send_attempts
WHERE coalesce(event_id, '') = '' AND channel IN ('email', 'push')
