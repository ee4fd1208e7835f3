-- The 100 newest logged attempts.
-- uses: notification_log
SELECT row_number() OVER (ORDER BY created_at DESC, attempt_id DESC)::INT AS list_position, *
FROM notification_log
QUALIFY list_position <= 100
