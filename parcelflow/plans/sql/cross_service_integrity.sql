-- Every row that carries one of the twelve links, looked up by itself.
-- uses: courier_roster_merge
WITH scans AS (SELECT DISTINCT * FROM tracking_scans), pings AS (SELECT DISTINCT * FROM courier_pings),
links(source_table, source_column, target, ids) AS (
    SELECT 'inbound_packages', 'resi', 'waybill', list(resi) FROM inbound_packages
    UNION ALL SELECT 'hub_scans', 'resi', 'waybill', list(resi) FROM hub_scans
    UNION ALL SELECT 'manifest_calls', 'resi', 'waybill', list(resi) FROM manifest_calls WHERE kind = 'add'
    UNION ALL SELECT 'tracking_scans', 'resi_id', 'waybill', list(resi_id) FROM scans
    UNION ALL SELECT 'shipping_calls', 'order_id', 'waybill', list(order_id) FROM shipping_calls WHERE kind = 'dispatch'
    UNION ALL SELECT 'send_attempts', 'awb', 'waybill', list(awb) FROM send_attempts WHERE coalesce(event_id, '') = ''
    UNION ALL SELECT 'inbound_packages', 'warehouse_id', 'hub', list(warehouse_id) FROM inbound_packages
    UNION ALL SELECT 'hub_scans', 'warehouse_id', 'hub', list(warehouse_id) FROM hub_scans
    UNION ALL SELECT 'manifest_calls', 'warehouse_id', 'hub', list(warehouse_id) FROM manifest_calls
              WHERE kind = 'receive'
    UNION ALL SELECT 'tracking_scans', 'location_code', 'hub', list(location_code) FROM scans
    UNION ALL SELECT 'courier_pings', 'courier_id', 'courier', list(courier_id) FROM pings
    UNION ALL SELECT 'shipping_calls', 'courier_id', 'courier', list(courier_id) FROM shipping_calls
              WHERE kind = 'set_status'
), targets(target, known) AS (
    SELECT 'waybill', list(awb) FROM parcel_orders
    UNION ALL SELECT 'hub', list(warehouse_id) FROM warehouses
    UNION ALL SELECT 'courier', list(courier_id) FROM courier_roster_merge
), sorted AS (
    SELECT source_table, source_column, coalesce(ids, []) AS carried, [id FOR id IN carried IF id <> ''] AS given,
           [id FOR id IN carried IF id <> '' AND NOT list_contains(coalesce(known, []), id)] AS lost
    FROM links JOIN targets USING (target)
)
SELECT source_table, source_column, len(carried) AS checked, len(carried) - len(given) AS missing,
       len(given) - len(lost) AS resolved, len(lost) AS dangling, len(list_distinct(lost)) AS dangling_values
FROM sorted
