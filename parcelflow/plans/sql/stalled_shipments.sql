-- Undelivered shipments that have been silent for over 72 hours.
-- uses: star_schema_load, event_normalization
WITH heard AS (
    SELECT awb, max(received_at) AS last_heard_at, (SELECT max(received_at) FROM bus_messages) AS now
    FROM event_normalization
    GROUP BY awb
)
SELECT awb, service_type, order_status, warehouse_id, courier_id, last_heard_at,
       (epoch_us(now) - epoch_us(last_heard_at)) / 1e6 / 3600 AS silent_hours
FROM star_schema_load JOIN heard USING (awb)
WHERE actual_duration_hours IS NULL AND last_heard_at < now - INTERVAL 72 HOUR
