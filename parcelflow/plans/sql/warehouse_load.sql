-- Shipments per last known hub.
-- uses: star_schema_load
SELECT warehouse_id, count(*) AS shipments FROM star_schema_load GROUP BY ALL
