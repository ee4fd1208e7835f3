-- Shipments by hub name and status.
-- uses: star_schema_load, dim_warehouse
SELECT warehouse_name, order_status, count(*) AS shipments
FROM star_schema_load JOIN dim_warehouse USING (warehouse_id)
GROUP BY ALL
