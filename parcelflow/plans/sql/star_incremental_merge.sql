-- The shipments, and what merging the running month does to each.
-- uses: star_schema_load, event_normalization
WITH running AS (
    SELECT awb, topic, received_at >= (SELECT date_trunc('month', max(received_at)) FROM bus_messages) AS late
    FROM event_normalization
)
SELECT *,
       CASE WHEN awb NOT IN (SELECT awb FROM running WHERE topic = 'order' AND NOT late) THEN 'inserted'
            WHEN awb IN (SELECT awb FROM running WHERE late) THEN 'matched'
            ELSE 'untouched' END AS merge_action
FROM star_schema_load
