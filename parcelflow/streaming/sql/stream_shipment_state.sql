-- The last state of each shipment.
-- uses: star_schema_load, event_normalization
SELECT awb, order_status, warehouse_id, courier_id, actual_duration_hours, notification_count, last_seq
FROM star_schema_load JOIN (SELECT awb, max(seq) AS last_seq FROM event_normalization GROUP BY awb) USING (awb)
