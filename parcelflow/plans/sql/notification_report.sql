-- Success by source, channel and event type.
-- uses: fact_notification, notification_log
SELECT source, channel, event_type, count(*) AS total, count(*) FILTER (success) AS successes,
       total - successes AS failures, 100 * successes / total AS success_rate,
       100 * failures / total AS failure_rate
FROM (
    SELECT 'warehouse' AS source, channel, event_type, success FROM fact_notification
    UNION ALL SELECT 'send_log', channel, event_type, success FROM notification_log
)
GROUP BY source, channel, event_type
