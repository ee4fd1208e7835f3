-- Every period in which a shipment had one status, hub and courier.
-- uses: shipment_writes
WITH states AS (
    SELECT awb, seq,
           {order_status: last_value(order_status IGNORE NULLS) OVER so_far,
            warehouse_id: last_value(warehouse_id IGNORE NULLS) OVER so_far,
            courier_id: coalesce(last_value(courier_id IGNORE NULLS) OVER so_far, 'N/A')} AS state
    FROM shipment_writes
    WHERE seq >= opened_seq
    WINDOW so_far AS (PARTITION BY awb ORDER BY seq)
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY awb ORDER BY seq)
)
SELECT awb, row_number() OVER versions AS version, state.order_status, state.warehouse_id, state.courier_id,
       seq AS from_seq, lead(seq) OVER versions AS to_seq, received_at AS valid_from,
       lead(received_at) OVER versions AS valid_to, to_seq IS NULL AS is_current
FROM changes JOIN bus_messages USING (seq)
WINDOW versions AS (PARTITION BY awb ORDER BY seq)
