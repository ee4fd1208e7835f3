-- The accepted messages, suppressed from a user's sixth of an hour on.
-- uses: notification_service
SELECT seq, user_id, awb, channel, date_trunc('hour', received_at) AS hour_start,
       row_number() OVER (PARTITION BY user_id, hour_start ORDER BY seq) > 5 AS suppressed
FROM notification_service JOIN bus_messages USING (seq)
WHERE reject_reason IS NULL
