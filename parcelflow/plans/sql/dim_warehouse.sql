-- The hub dimension without its hash key.
-- uses: shipment_openings, event_normalization
WITH codes(warehouse_id) AS (
    SELECT 'WH-BDG'
    UNION SELECT warehouse_id FROM inbound_packages JOIN shipment_openings ON awb = resi
    UNION SELECT hub FROM event_normalization WHERE topic = 'tracking'
)
SELECT warehouse_id, coalesce(name, 'Transit Hub ' || warehouse_id) AS warehouse_name,
       coalesce(city, 'Unknown') AS city, coalesce(region, 'Unknown') AS region,
       coalesce(warehouse_type, 'TRANSIT') AS warehouse_type
FROM codes LEFT JOIN warehouses USING (warehouse_id)
