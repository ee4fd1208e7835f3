-- Shipment state over de-duplicated events in the order in which they happened.
-- uses: shipment_writes, star_schema_load
WITH kept AS (
    SELECT * FROM shipment_writes WHERE seq = opened_seq
    UNION ALL
    SELECT * FROM shipment_writes
    WHERE topic <> 'order'
    QUALIFY event_id IS NULL OR seq = min(seq) OVER (PARTITION BY awb, event_id)
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY awb ORDER BY topic <> 'order', event_time, topic, seq) AS step
    FROM kept
), rebuilt AS (
    SELECT awb, arg_max(order_status, step) AS order_status, arg_max(warehouse_id, step) AS warehouse_id,
           coalesce(arg_max(courier_id, step), 'N/A') AS courier_id, arg_max(hours, step) AS actual_duration_hours,
           (count(*) - 1)::INT AS notification_count
    FROM ordered
    GROUP BY awb
)
SELECT r.*, r.order_status <> s.order_status AS status_differs FROM rebuilt r JOIN star_schema_load s USING (awb)
